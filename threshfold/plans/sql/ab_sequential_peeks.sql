WITH {{peeks}}
SELECT * FROM peeks
