"""DuckDB SQL equivalent of naive Bayes, the only classifier here with a closed-form solution."""

from shelfwise.queries.text_sql import FEATURE_CTES

_MODEL_CTES = f"""
{FEATURE_CTES},
priors AS (
    SELECT sentiment_label, ln(count(*) / (SELECT count(*) FROM train)) AS log_prior
    FROM train GROUP BY sentiment_label),
pseudo_counts AS (
    SELECT sentiment_label, term, weight FROM weights JOIN train USING (row_no)
    UNION ALL
    SELECT unnest([0, 1, 2]), term, 1 FROM vocabulary),
model AS (
    SELECT sentiment_label, term, log_prior,
           ln(sum(weight) / sum(sum(weight)) OVER (PARTITION BY sentiment_label)) AS log_likelihood
    FROM pseudo_counts JOIN priors USING (sentiment_label)
    GROUP BY sentiment_label, term, log_prior)
"""

NAIVE_BAYES_MODEL = f"WITH {_MODEL_CTES} SELECT * FROM model"

NAIVE_BAYES_PREDICTIONS = f"""
WITH {_MODEL_CTES},
evidence AS (
    SELECT row_no, sentiment_label AS label, sum(weight * log_likelihood) AS evidence
    FROM weights JOIN model USING (term) GROUP BY ALL),
scores AS (
    SELECT held_out.*, log_prior + coalesce(evidence, 0) AS score,
           exp(score - max(score) OVER (PARTITION BY row_no)) AS odds
    FROM (SELECT *, unnest([0, 1, 2]) AS label FROM splits WHERE data_split <> 'train') AS held_out
    JOIN priors ON priors.sentiment_label = label
    LEFT JOIN evidence USING (row_no, label))
SELECT row_no, data_split, sentiment_label, first(label ORDER BY score DESC, label) AS prediction,
       sum(if(label = 0, odds, 0)) / sum(odds) AS p_negative,
       sum(if(label = 1, odds, 0)) / sum(odds) AS p_neutral,
       sum(if(label = 2, odds, 0)) / sum(odds) AS p_positive
FROM scores
GROUP BY row_no, data_split, sentiment_label
"""
