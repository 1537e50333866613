"""Record matching for projects with shared contacts and for duplicate person records."""
