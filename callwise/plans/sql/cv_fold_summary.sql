-- Count, mean and population std of each version's stored fold F1 scores.
SELECT version, coalesce(len(fold_f1), 0)::INT AS n_folds,
       CASE WHEN coalesce(len(fold_f1), 0) > 0 THEN list_avg(fold_f1) END AS f1_mean,
       CASE WHEN coalesce(len(fold_f1), 0) > 0 THEN sqrt(list_aggregate(fold_f1, 'var_pop')) END AS f1_std
FROM model_registry
