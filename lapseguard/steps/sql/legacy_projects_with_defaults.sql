SELECT project, 'Does not Exist' AS regulatory_binder_status FROM projects
