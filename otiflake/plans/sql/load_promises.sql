SELECT * FROM f_promises
