"""Migration of the legacy database to the new schema, with pre- and post-migration validation."""
