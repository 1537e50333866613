SELECT * FROM projectbodies
