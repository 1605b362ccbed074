WITH r AS ({specimen_rule_predictions}),
a AS (SELECT species AS cls, count(*) AS actual, sum(CASE WHEN species = prediction THEN 1 ELSE 0 END) AS correct FROM r GROUP BY species),
p AS (SELECT prediction AS cls, count(*) AS predicted FROM r GROUP BY prediction),
m AS (SELECT a.cls, actual, correct, CASE WHEN coalesce(predicted, 0) > 0 THEN correct / predicted ELSE 0.0 END AS precision,
             CASE WHEN actual > 0 THEN correct / actual ELSE 0.0 END AS recall
      FROM a LEFT JOIN p ON a.cls = p.cls),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m)
SELECT sum(correct) / sum(actual) AS accuracy, sum(precision * actual) / sum(actual) AS weighted_precision,
       sum(recall * actual) / sum(actual) AS weighted_recall, sum(f1 * actual) / sum(actual) AS weighted_f1
FROM f
