"""DuckDB reference SQL for the classifier evaluation queries."""

_GROUP_KEYS = "evaluation_id, model_name, data_split"

_SCORED = """
SELECT *, list_position(class_scores, list_max(class_scores)) - 1 AS predicted_label,
       list_transform(odds, lambda odd: round(odd / list_sum(odds), 4)) AS shares
FROM (
    SELECT DISTINCT *,
           list_transform(class_scores, lambda score: exp(score - list_max(class_scores))) AS odds
    FROM classifier_scores
    WHERE len(class_scores) = 3 AND len(list_filter(class_scores, lambda s: isfinite(s))) = 3)
"""

_VALID_PREDICTIONS = f"FROM ({_SCORED}) WHERE true_label IN (0, 1, 2)"

CLASS_PROBABILITIES = f"""
SELECT score_id, ['Negative', 'Neutral', 'Positive'][predicted_label + 1] AS sentiment,
       list_max(shares) AS confidence, shares[1] AS p_negative, shares[2] AS p_neutral,
       shares[3] AS p_positive
FROM ({_SCORED})
"""

CONFUSION_MATRIX = f"""
WITH usable AS ({_VALID_PREDICTIONS})
SELECT {_GROUP_KEYS}, true_label, predicted_label, count(score_id) AS example_count
FROM (
    SELECT *, unnest([0, 0, 0, 1, 1, 1, 2, 2, 2]) AS true_label,
           unnest([0, 1, 2, 0, 1, 2, 0, 1, 2]) AS predicted_label
    FROM (SELECT DISTINCT {_GROUP_KEYS} FROM usable))
LEFT JOIN usable USING ({_GROUP_KEYS}, true_label, predicted_label)
GROUP BY ALL
"""

_PER_CLASS_METRICS = f"""
SELECT *, if(predicted = 0, 0, correct / predicted) AS p,
       if(support = 0, 0, correct / support) AS r,
       if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
FROM (
    SELECT {_GROUP_KEYS}, label, count(*) FILTER (true_label = label) AS support,
           count(*) FILTER (predicted_label = label) AS predicted,
           count(*) FILTER (true_label = label AND predicted_label = label) AS correct
    FROM (SELECT *, unnest([0, 1, 2]) AS label FROM ({_VALID_PREDICTIONS}))
    GROUP BY {_GROUP_KEYS}, label)
"""

CLASSIFICATION_METRICS = f"""
SELECT {_GROUP_KEYS}, CAST(sum(support) AS BIGINT) AS examples, sum(correct) / examples AS accuracy,
       sum(p * support) / examples AS precision_weighted,
       sum(r * support) / examples AS recall_weighted, sum(f * support) / examples AS f1_weighted
FROM ({_PER_CLASS_METRICS})
GROUP BY {_GROUP_KEYS}
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS ({_PER_CLASS_METRICS})
SELECT {_GROUP_KEYS}, ['Negative', 'Neutral', 'Positive'][label + 1] AS report_line,
       p AS precision_value, r AS recall_value, f AS f1_value, support
FROM classes
UNION ALL
SELECT {_GROUP_KEYS}, 'macro avg', avg(p), avg(r), avg(f), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY {_GROUP_KEYS}
UNION ALL
SELECT {_GROUP_KEYS}, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, examples
FROM ({CLASSIFICATION_METRICS})
"""

BEST_MODEL_SELECTION = f"""
WITH metrics AS (
    SELECT *, list_position(['tfidf_logreg_v1', 'tfidf_nb_v1', 'tfidf_svm_v1'], model_name) AS place
    FROM ({CLASSIFICATION_METRICS}))
SELECT evaluation_id, model_name AS best_model, chosen.f1_weighted AS validation_f1,
       coalesce(tested.f1_weighted, 0) AS test_f1, coalesce(tested.accuracy, 0) AS test_accuracy
FROM (FROM metrics WHERE data_split = 'validation' AND place IS NOT NULL) AS chosen
LEFT JOIN (FROM metrics WHERE data_split = 'test') AS tested USING (evaluation_id, model_name)
QUALIFY row_number() OVER (
    PARTITION BY evaluation_id ORDER BY round(validation_f1, 9) DESC, chosen.place) = 1
"""

SENTIMENT_ERROR_EXAMPLES = f"""
SELECT score_id, evaluation_id, model_name, true_label, predicted_label,
       CAST(row_number() OVER (
           PARTITION BY evaluation_id, model_name, true_label, predicted_label
           ORDER BY list_max(shares) DESC, score_id) AS INT) AS error_rank,
       list_max(shares) AS confidence
FROM ({_VALID_PREDICTIONS})
WHERE data_split = 'test' AND true_label <> predicted_label
QUALIFY error_rank <= 3
"""
