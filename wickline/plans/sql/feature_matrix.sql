-- uses: bars
WITH series AS MATERIALIZED (SELECT symbol AS id, * FROM bars)
$training_features
