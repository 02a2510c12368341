"""DuckDB SQL equivalents of the ``sites`` queries that do not require a model."""

from shelfwatch.plans.inputs_sql import VALID_SITES_CTE

INDEX_LABELS = """
SELECT site_id, label, CAST(dense_rank() OVER (ORDER BY alike DESC, label) - 1 AS INTEGER) AS label_index,
       CASE WHEN label = 0 THEN '0.0' ELSE '1.0' END AS decoded_label
FROM (SELECT *, count(*) OVER (PARTITION BY label) AS alike FROM site_checks WHERE label IN (0, 1))
"""

FEATURE_CATEGORIES = f"WITH {VALID_SITES_CTE} SELECT * FROM categories"

INDEX_FEATURES = f"""
WITH {VALID_SITES_CTE}
SELECT site_id, list(coalesce(category_index, value) ORDER BY slot) AS indexed_features
FROM slot_values LEFT JOIN categories USING (slot, value) GROUP BY site_id
"""

FEATURE_CORRELATIONS = f"""
WITH {VALID_SITES_CTE},
slots AS (SELECT CAST(range AS INTEGER) AS slot FROM range(30)),
paired AS (
    SELECT a.slot AS slot_a, b.slot AS slot_b, features[a.slot + 1] AS x, features[b.slot + 1] AS y
    FROM slots a JOIN slots b ON a.slot < b.slot LEFT JOIN sites ON true
)
SELECT slot_a, slot_b, covar_samp(x, y) AS covariance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY ALL
"""

FEATURE_GINI_GAIN = f"""
WITH {VALID_SITES_CTE},
counts AS (
    SELECT slot, value, count(*) AS n, sum(label) AS ones, count(*) OVER whole AS n_values,
           sum(count(*)) OVER whole AS all_n, sum(sum(label)) OVER whole AS all_ones,
           row_number() OVER (PARTITION BY slot ORDER BY value) - 1 AS place
    FROM slot_values WHERE label IN (0, 1) GROUP BY slot, value WINDOW whole AS (PARTITION BY slot)
),
splits AS (
    SELECT slot, n_values, all_n, all_ones, sum(n) OVER up_to AS n, sum(ones) OVER up_to AS ones
    FROM counts WINDOW up_to AS (PARTITION BY slot ORDER BY value)
    UNION ALL
    SELECT slot, n_values, all_n, all_ones, sum(n), sum(ones)
    FROM counts JOIN range(16) subsets(members) ON n_values <= 4 AND (members >> least(place, 4)) & 1 = 1
    GROUP BY slot, n_values, all_n, all_ones, members
)
SELECT slot, n_values, coalesce(greatest(0, max(2 / all_n * (
           all_ones * (1 - all_ones / all_n) - ones * (1 - ones / n)
           - (all_ones - ones) * (1 - (all_ones - ones) / (all_n - n))
       )) FILTER (n < all_n)), 0) AS gain
FROM splits GROUP BY ALL
"""
