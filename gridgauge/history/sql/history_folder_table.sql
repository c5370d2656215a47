WITH {{folder}}
SELECT * FROM folder
