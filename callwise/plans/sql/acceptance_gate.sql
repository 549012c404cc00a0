-- Whether each registered version clears F1 >= 0.30 and ROC-AUC >= 0.70.
WITH r AS (
  SELECT version, test_metrics.f1 AS f1, test_metrics.roc_auc AS roc_auc,
         coalesce(test_metrics.f1 >= 0.30, false) AS f1_ok, coalesce(test_metrics.roc_auc >= 0.70, false) AS auc_ok
  FROM model_registry)
SELECT version, f1, roc_auc, f1_ok AND auc_ok AS accepted,
       CASE WHEN f1_ok AND auc_ok THEN NULL
            ELSE concat_ws(',', CASE WHEN NOT f1_ok THEN 'f1' END, CASE WHEN NOT auc_ok THEN 'roc_auc' END) END AS reason
FROM r
