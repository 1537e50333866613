SELECT * FROM projectbodies ANTI JOIN irb_submissions USING (project, regbody)
