SELECT * FROM projectemails ANTI JOIN projects USING (project)
