"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables
registered as views under their own names. Tests compare the Spark jobs with it.

Only jobs whose result SQL can state exactly have an entry; model fitting, hashing and
distribution tails are checked by hand-worked cases and parity tests instead.
"""

from __future__ import annotations

# ASCII whitespace stripped from category names: space, tab, LF, VT, FF, CR.
_ASCII_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

CURRENT_ARTICLES_SQL = """
SELECT doc_id, split, categories, title, text, published, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY doc_id
    ORDER BY updated_at DESC NULLS LAST, text DESC NULLS LAST, title DESC NULLS LAST) AS rn
  FROM articles)
WHERE rn = 1
"""

LABELLED_ROWS_SQL = f"""
SELECT DISTINCT doc_id, class, split, text
FROM (
  SELECT doc_id, split, coalesce(text, '') AS text, lower(trim(c, {_ASCII_WS})) AS class
  FROM ({CURRENT_ARTICLES_SQL}) AS cur, unnest(cur.categories) AS u(c))
WHERE class IS NOT NULL AND class <> ''
"""

WORD_LIST_SQL = """
SELECT list_name, line_no::INTEGER AS line_no,
       CASE WHEN list_name = 'stopwords_en' THEN line ELSE substr(line, 1, 1) END AS entry
FROM word_lists
WHERE list_name IN ('stopwords_en', 'punctuation_en') AND line IS NOT NULL AND line <> ''
"""

FOLD_OF_DOCUMENT_SQL = f"""
SELECT doc_id, class, ((('0x' || substr(md5('58913:' || doc_id::VARCHAR), 1, 8))::UBIGINT) % 10)::INTEGER AS fold
FROM ({LABELLED_ROWS_SQL})
"""

LABEL_INDEX_SQL = f"""
SELECT class, (row_number() OVER (ORDER BY count(*) DESC, class) - 1)::DOUBLE AS label,
       count(*)::BIGINT AS rows
FROM ({LABELLED_ROWS_SQL})
GROUP BY class
"""

DISTINCT_PREDICTIONS_SQL = "SELECT DISTINCT classifier, fold, doc_id, class, label, prediction FROM predictions"

ACCURACY_SQL = f"""
SELECT classifier, fold, count(*)::BIGINT AS rows,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM ({DISTINCT_PREDICTIONS_SQL})
GROUP BY classifier, fold
"""

_PER_LABEL_SQL = f"""
WITH c AS (
  SELECT classifier, fold, label, prediction, count(*) AS n, min(class) AS class_min
  FROM ({DISTINCT_PREDICTIONS_SQL}) GROUP BY ALL),
l AS (
  SELECT classifier, fold, label AS l, n AS support, 0 AS predicted,
         CASE WHEN label = prediction THEN n ELSE 0 END AS tp, class_min FROM c
  UNION ALL
  SELECT classifier, fold, prediction AS l, 0, n, 0, NULL FROM c),
s AS (
  SELECT classifier, fold, l AS label, sum(support) AS support, sum(predicted) AS predicted,
         sum(tp) AS tp, min(class_min) AS class
  FROM l GROUP BY classifier, fold, l),
m AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM s)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
          ELSE 0 END AS f1
FROM m
"""

F1_AVERAGES_SQL = f"""
SELECT classifier, fold, avg(f1) AS f1_macro, sum(f1 * support) / sum(support) AS f1_weighted
FROM ({_PER_LABEL_SQL})
GROUP BY classifier, fold
"""

CLASS_REPORT_SQL = f"""
WITH c AS (
  SELECT classifier, label, prediction, count(*) AS n, min(class) AS class_min
  FROM ({DISTINCT_PREDICTIONS_SQL}) WHERE fold IS NULL GROUP BY ALL),
l AS (
  SELECT classifier, label AS l, n AS support, 0 AS predicted,
         CASE WHEN label = prediction THEN n ELSE 0 END AS tp, class_min FROM c
  UNION ALL
  SELECT classifier, prediction AS l, 0, n, 0, NULL FROM c),
s AS (
  SELECT classifier, l AS label, sum(support) AS support, sum(predicted) AS predicted,
         sum(tp) AS tp, min(class_min) AS class
  FROM l GROUP BY classifier, l),
m AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM s WHERE support > 0)
SELECT classifier, (row_number() OVER (PARTITION BY classifier ORDER BY label))::INTEGER AS position,
       label, class, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       support::BIGINT AS support
FROM m
"""

CLASS_DICTIONARY_SQL = f"""
SELECT classifier, class, label, count(*)::BIGINT AS rows
FROM ({DISTINCT_PREDICTIONS_SQL})
GROUP BY classifier, class, label
"""

DECODED_PREDICTIONS_SQL = f"""
WITH p AS ({DISTINCT_PREDICTIONS_SQL}),
names AS (SELECT classifier, label, min(class) AS predicted_class FROM p GROUP BY classifier, label)
SELECT p.classifier, p.fold, p.doc_id, p.class, p.label, p.prediction, names.predicted_class
FROM p LEFT JOIN names ON p.classifier = names.classifier AND p.prediction = names.label
"""

_GROUP_SUMMARY_SQL = f"""
WITH acc AS (
  SELECT classifier, fold, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
  FROM ({DISTINCT_PREDICTIONS_SQL}) GROUP BY classifier, fold),
f1 AS ({F1_AVERAGES_SQL})
SELECT acc.classifier, acc.fold, acc.accuracy, f1.f1_macro, f1.f1_weighted
FROM acc JOIN f1 ON acc.classifier = f1.classifier AND acc.fold IS NOT DISTINCT FROM f1.fold
"""

CLASSIFIER_SUMMARY_SQL = f"""
SELECT classifier, accuracy, f1_macro, f1_weighted FROM ({_GROUP_SUMMARY_SQL}) WHERE fold IS NULL
"""

FOLD_METRICS_SQL = f"""
SELECT classifier, fold, accuracy, f1_weighted, f1_macro FROM ({_GROUP_SUMMARY_SQL}) WHERE fold IS NOT NULL
"""

FOLD_METRICS_HEAD_SQL = f"""
SELECT (row_number() OVER (ORDER BY classifier, fold))::INTEGER AS position, *
FROM ({FOLD_METRICS_SQL}) ORDER BY classifier, fold LIMIT 5
"""

FOLD_SIZES_SQL = f"""
WITH t AS (SELECT * FROM ({FOLD_OF_DOCUMENT_SQL}) AS f JOIN ({LABELLED_ROWS_SQL}) AS l USING (doc_id, class)
           WHERE l.split = 'training'),
folds AS (SELECT range::INTEGER AS fold FROM range(10))
SELECT folds.fold,
       ((SELECT count(*) FROM t) - count(t.doc_id))::BIGINT AS n_training,
       count(t.doc_id)::BIGINT AS n_validation,
       count(DISTINCT t.doc_id)::BIGINT AS n_documents
FROM folds LEFT JOIN t ON t.fold = folds.fold
GROUP BY folds.fold
"""

EMBEDDING_SCALING_SQL = """
WITH e AS (
  SELECT vec_id, vec_id % 5 <> 0 AS fit, (i - 1)::INTEGER AS position, embedding[i]::DOUBLE AS x
  FROM embeddings, range(1, len(embedding) + 1) AS r(i)
  WHERE embedding IS NOT NULL),
s AS (SELECT position, min(x) AS lo, max(x) AS hi FROM e WHERE fit GROUP BY position)
SELECT vec_id, e.position,
       CASE WHEN x IS NULL OR lo IS NULL THEN NULL WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END AS scaled
FROM e LEFT JOIN s USING (position)
"""

TOPIC_CONFUSIONS_SQL = f"""
WITH preds AS ({DISTINCT_PREDICTIONS_SQL}),
names AS (SELECT classifier, label, min(class) AS class FROM preds GROUP BY classifier, label),
judged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM preds q WHERE q.fold IS NULL AND q.classifier = p.classifier
                      AND q.doc_id = p.doc_id AND q.label = p.prediction) AS filed
  FROM preds p WHERE p.fold IS NULL)
SELECT j.classifier, j.label, j.prediction, any_value(a.class) AS class, any_value(b.class) AS predicted_class,
       count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER (PARTITION BY j.classifier, j.label) AS share,
       count(*) FILTER (WHERE filed)::BIGINT AS also_filed
FROM judged j JOIN names a ON a.classifier = j.classifier AND a.label = j.label
LEFT JOIN names b ON b.classifier = j.classifier AND b.label = j.prediction
GROUP BY j.classifier, j.label, j.prediction
"""

ORACLE_SQL: dict[str, str] = {
    "topic_confusions": TOPIC_CONFUSIONS_SQL,
    "articles_upsert": CURRENT_ARTICLES_SQL,
    "labelled_table": LABELLED_ROWS_SQL,
    "word_list": WORD_LIST_SQL,
    "kfold_assign": FOLD_OF_DOCUMENT_SQL,
    "index_labels": LABEL_INDEX_SQL,
    "predictions_read": DISTINCT_PREDICTIONS_SQL,
    "accuracy": ACCURACY_SQL,
    "f1_averages": F1_AVERAGES_SQL,
    "class_report": CLASS_REPORT_SQL,
    "class_dictionary": CLASS_DICTIONARY_SQL,
    "decode_labels": DECODED_PREDICTIONS_SQL,
    "classifier_summary": CLASSIFIER_SUMMARY_SQL,
    "fold_metrics": FOLD_METRICS_SQL,
    "fold_metrics_head": FOLD_METRICS_HEAD_SQL,
    "kfold_by_column": FOLD_SIZES_SQL,
    "minmax_scale": EMBEDDING_SCALING_SQL,
}
