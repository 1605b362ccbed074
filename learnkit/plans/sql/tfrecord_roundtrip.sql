SELECT specimen_id AS id, species, sepal_length::FLOAT AS sepal_length, sepal_width::FLOAT AS sepal_width,
       petal_length::FLOAT AS petal_length, petal_width::FLOAT AS petal_width,
       CASE WHEN sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL THEN NULL
            ELSE [sepal_length, sepal_width, petal_length, petal_width]::FLOAT[] END AS measures
FROM specimens
