WITH examples AS (FROM $input)
FROM {{examples | steps/mlp_scored}} UNION ALL BY NAME FROM {{examples | steps/cnn_scored}}
