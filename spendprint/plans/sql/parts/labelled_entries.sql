-- The score log's entries that have a label and a usable score, each once.
SELECT DISTINCT * FROM score_log WHERE target IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1
