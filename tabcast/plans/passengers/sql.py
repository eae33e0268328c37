"""DuckDB reference queries for the passenger jobs that do not depend on a fitted model."""

from itertools import combinations

from tabcast.plans.sql import column_summary_sql, table, union_all

_DETAILS = """pclass, passenger_name, coalesce(sex = 'male', false)::BIGINT AS is_male, age,
    sibsp, parch, ticket, fare, cabin, embarked"""

_WITH_PASSENGERS = f"""
WITH raw AS (
    SELECT 'train' AS split, passenger_id, survived::DOUBLE AS survived, {_DETAILS}
    FROM {table("passengers_train")}
    UNION ALL
    SELECT 'test', passenger_id, survived, {_DETAILS}
    FROM {table("passengers_test")} JOIN {table("passenger_labels")} USING (passenger_id)
),
by_group AS (
    SELECT raw.*, coalesce(age, median_age) AS age_by_median, coalesce(age, mean_age) AS age_by_mean
    FROM raw LEFT JOIN (
        SELECT pclass, sibsp, parch, embarked, is_male,
            median(age) AS median_age, avg(age) AS mean_age
        FROM raw GROUP BY ALL
    ) USING (pclass, sibsp, parch, embarked, is_male)
),
filled AS (
    SELECT * REPLACE (
            coalesce(age_by_median, (SELECT median(age_by_median) FROM by_group)) AS age,
            coalesce(fare, (SELECT median(fare) FROM raw)) AS fare,
            coalesce(embarked, 'S') AS embarked),
        CASE WHEN by_group.age IS NOT NULL THEN 'given'
             WHEN age_by_median IS NOT NULL THEN 'group'
             ELSE 'overall' END AS age_source
    FROM by_group
)"""

_BAND_CODES = """
    CASE WHEN age <= 16 THEN 0 WHEN age <= 32 THEN 1 WHEN age <= 48 THEN 2
         WHEN age <= 64 THEN 3 WHEN age > 64 THEN 4 END::BIGINT AS age_code,
    CASE WHEN fare <= 102 THEN 0 WHEN fare <= 204 THEN 1 WHEN fare <= 307 THEN 2
         WHEN fare <= 409 THEN 3 WHEN fare > 409 THEN 4 END::BIGINT AS fare_code"""

_PLAIN_FEATURES = """
    pclass::DOUBLE AS pclass, CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 END::DOUBLE AS sex,
    coalesce(age, -1) AS age, sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch, fare"""


def _bin_index_sql(
    column: str, bins: int | str, right_closed: bool, window_spec: str = ""
) -> str:
    """Build SQL for a column's equal-width bin index between its window's minimum and maximum."""
    low = f"min({column}) OVER ({window_spec})"
    high = f"max({column}) OVER ({window_spec})"
    position = f"{bins} * ({column} - {low})::DOUBLE / ({high} - {low})"
    bin_index = f"ceil({position}) - 1" if right_closed else f"floor({position})"
    return f"""CASE WHEN {column} IS NULL THEN NULL WHEN {low} = {high} THEN 0
        ELSE greatest(least({bin_index}, {bins} - 1), 0) END::BIGINT"""


def _histogram_sql(keys: str, bins: int | str) -> str:
    """Build SQL for the histogram of each group in the ``ages`` CTE."""
    return f""",
    layouts AS (
        SELECT {keys}, min(age) AS low, max(age) - min(age) AS span,
            CASE WHEN span = 0 THEN 1 ELSE {bins} END::BIGINT AS bins
        FROM ages GROUP BY {keys}
    ),
    binned AS (
        SELECT {keys}, age, {_bin_index_sql("age", "bins", False, f"PARTITION BY {keys}")} AS bin_no
        FROM ages JOIN layouts USING ({keys})
    )
    SELECT {keys}, bin_no, low + bin_no * span / bins AS lo, low + (bin_no + 1) * span / bins AS hi,
        count(age) AS passengers
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM layouts)
    LEFT JOIN binned USING ({keys}, bin_no)
    GROUP BY ALL"""


def _density_sql(keys: str) -> str:
    """Build SQL for the Gaussian kernel density estimate of each group in the ``ages`` CTE."""
    return f""",
    curves AS (
        SELECT {keys}, min(age) AS low, max(age) - min(age) AS span,
            stddev_samp(age) * pow(count(*), -0.2) AS h
        FROM ages GROUP BY {keys} HAVING span > 0
    ),
    points AS (
        SELECT *, low + point_no * span / 199 AS x
        FROM (SELECT *, unnest(range(200)) AS point_no FROM curves)
    )
    SELECT {keys}, point_no, x AS age,
        avg(exp(-0.5 * ((x - ages.age) / h) ^ 2) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN ages USING ({keys})
    GROUP BY {keys}, point_no, x"""


PASSENGER_UNION = f"{_WITH_PASSENGERS} SELECT * FROM raw"

PASSENGER_IMPUTATION = f"""{_WITH_PASSENGERS}
SELECT split, passenger_id, age, age_source, fare, embarked FROM filled
"""

AGE_GROUP_IMPUTATION = f"""{_WITH_PASSENGERS}
SELECT split, passenger_id, age_by_median, age_by_mean FROM by_group
"""

PASSENGER_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY passenger_id) AS row_no, *
FROM {table("passengers_train")} ORDER BY passenger_id LIMIT 5
"""

_COMBINED_TYPES = {
    "split": "string",
    "passenger_id": "bigint",
    "survived": "double",
    "pclass": "bigint",
    "passenger_name": "string",
    "is_male": "bigint",
    "age": "double",
    "sibsp": "bigint",
    "parch": "bigint",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}

PASSENGER_TABLE_INFO = _WITH_PASSENGERS + union_all(
    f"""SELECT '{name}' AS column_name, {position}::BIGINT AS column_position,
        '{data_type}' AS data_type, count(*) AS row_count, 13::BIGINT AS column_count,
        count({name}) AS non_null_count, count(*) - count({name}) AS null_count
    FROM raw""" for position, (name, data_type) in enumerate(_COMBINED_TYPES.items())
)

PASSENGER_COLUMN_PROFILE = _WITH_PASSENGERS + union_all(
    f"SELECT '{stage}' AS stage, '{name}' AS column_name, {column_summary_sql(name, True)} FROM {stage}"
    for stage in ("raw", "filled")
    for name, data_type in _COMBINED_TYPES.items()
    if data_type != "string"
)

PASSENGER_TEXT_SUMMARY = _WITH_PASSENGERS + union_all(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS non_null_count,
        count(*) AS distinct_count, first({name} ORDER BY n DESC, {name}) AS top_value,
        coalesce(max(n), 0) AS top_count
    FROM (SELECT {name}, count(*) AS n FROM filled WHERE {name} IS NOT NULL GROUP BY ALL)"""
    for name in ("passenger_name", "ticket", "embarked")
)

EMBARKED_SHARES = f"""{_WITH_PASSENGERS}
SELECT embarked, count(*) AS passengers, count(*) / sum(count(*)) OVER () AS share
FROM raw WHERE embarked IS NOT NULL GROUP BY embarked
"""

_WITH_STAGE_AGES = f"""{_WITH_PASSENGERS},
ages AS (
    SELECT 'raw' AS stage, age FROM raw WHERE age IS NOT NULL
    UNION ALL
    SELECT 'filled', age FROM filled WHERE age IS NOT NULL
)"""

_WITH_FACET_AGES = f"""{_WITH_PASSENGERS},
ages AS (
    FROM (
        SELECT unnest(['none', 'is_male', 'pclass']) AS facet_by,
            unnest([0, is_male, pclass]) AS facet_value, survived::BIGINT AS survived, age
        FROM filled
    )
    WHERE facet_value IS NOT NULL AND survived IS NOT NULL AND age IS NOT NULL
)"""

_AUTOMATIC_BINS = """ceil(span / least(
    span / (log2(count(*)) + 1),
    nullif(2 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) / pow(count(*), 1 / 3), 0)))"""

AGE_HISTOGRAMS = _WITH_STAGE_AGES + _histogram_sql("stage", _AUTOMATIC_BINS)

AGE_DENSITY_CURVES = _WITH_STAGE_AGES + _density_sql("stage")

AGE_FACET_HISTOGRAMS = _WITH_FACET_AGES + _histogram_sql(
    "facet_by, facet_value, survived", 20
)

AGE_FACET_DENSITIES = _WITH_FACET_AGES + _density_sql("facet_by, facet_value, survived")

_PAIRED = ("age", "survived", "pclass", "sibsp", "parch", "is_male")

PASSENGER_PAIR_DISTRIBUTION = f"""{_WITH_PASSENGERS},
binned AS (SELECT {", ".join(f"{_bin_index_sql(name, 10, False)} AS {name}" for name in _PAIRED)} FROM raw)
""" + union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS bin_a, {b} AS bin_b,
        count(*) AS passengers
    FROM binned WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"""
    for a, b in combinations(_PAIRED, 2)
)

SURVIVAL_RATE_BY_BIN = f"""{_WITH_PASSENGERS},
binned AS (
    SELECT *, {_bin_index_sql("value", 5, True, "PARTITION BY feature")} AS bin_no
    FROM (
        SELECT unnest(['age', 'fare']) AS feature, unnest([age, fare]) AS value, survived
        FROM filled
    )
    WHERE value IS NOT NULL
),
all_bins AS (
    SELECT *, unnest(range(CASE WHEN span = 0 THEN 1 ELSE 5 END)) AS bin_no
    FROM (SELECT feature, min(value) AS low, max(value) - low AS span FROM binned GROUP BY feature)
)
SELECT feature, bin_no,
    CASE WHEN bin_no = 0 THEN low - span / 1000 ELSE low + bin_no * span / 5 END AS lo,
    low + (bin_no + 1) * span / 5 AS hi,
    count(value) AS passengers, avg(survived) AS survival_rate
FROM all_bins LEFT JOIN binned USING (feature, bin_no) GROUP BY ALL
"""

PASSENGER_EXPLORATION = _WITH_PASSENGERS + union_all(
    f"""SELECT '{name}' AS feature, {name}::VARCHAR AS level_text, count(*) AS passengers,
        avg(survived) AS survival_rate,
        row_number() OVER (ORDER BY survival_rate DESC NULLS LAST, level_text) AS rate_rank
    FROM filled WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("pclass", "is_male", "embarked", "sibsp", "parch")
)

PASSENGER_MODEL_INPUTS = f"""
SELECT *, pclass + sex + age + sibsp + parch + fare IS NOT NULL AS is_complete
FROM (
    SELECT 'train' AS split, passenger_id, {_PLAIN_FEATURES}, survived::DOUBLE AS label
    FROM {table("passengers_train")}
    UNION ALL
    SELECT 'test', passenger_id, {_PLAIN_FEATURES}, NULL FROM {table("passengers_test")}
)
"""

PASSENGER_BIN_CODES = f"""
SELECT passenger_id, {_BAND_CODES},
    {_bin_index_sql("age", 5, True)} AS age_bin, {_bin_index_sql("fare", 5, True)} AS fare_bin
FROM {table("passengers_train")}
"""

PASSENGER_ONE_HOT = union_all(f"""SELECT passenger_id, '{name}_' || level AS indicator,
        coalesce({name} = level, false)::BIGINT AS is_set
    FROM (
        SELECT passenger_id, {name}, unnest((
            SELECT list_sort(list(DISTINCT {name}))[2:]
            FROM passengers_train WHERE {name} IS NOT NULL
        )) AS level
        FROM passengers_test
    )""" for name in ("pclass", "sibsp", "embarked"))

_SET_INDICATORS = ", ".join(
    f"CASE WHEN {name} > min({name}) OVER () THEN '{name}_' || {name} END"
    for name in ("pclass", "sibsp", "fare_code", "embarked", "age_code")
)

PASSENGER_FEATURE_TABLES = f"""{_WITH_PASSENGERS}
SELECT split, passenger_id, CASE WHEN split = 'train' THEN survived::BIGINT END AS survived,
    is_male, parch, concat_ws(',', {_SET_INDICATORS}) AS hot_indicators
FROM (SELECT *, {_BAND_CODES} FROM filled)
"""


def _dense_layer_sql(layer_no: int, input_dim: int, units: int) -> str:
    """Build a CTE that applies a dense layer with sinusoidal weights to the previous layer."""
    return f"""
    layer_{layer_no} AS MATERIALIZED (
        SELECT passenger_id, list_transform(
            [[sin({layer_no} + i * j) / sqrt({input_dim}) FOR j IN generate_series(1, {input_dim})]
             FOR i IN generate_series(1, {units})],
            lambda weights, i: cos({layer_no} + i) / 10 + list_dot_product(weights, earlier.outputs)
        ) AS outputs
        FROM layer_{layer_no - 1} AS earlier
    )"""


NETWORK_BATCH_SCORING = f"""
WITH layer_0 AS MATERIALIZED (
    SELECT passenger_id, [pclass, sex, age, sibsp, parch, fare] AS outputs
    FROM ({PASSENGER_MODEL_INPUTS}) WHERE split = 'test' AND is_complete
),
{_dense_layer_sql(1, 6, 122)}, {_dense_layer_sql(2, 122, 32)},
{_dense_layer_sql(3, 32, 2)}, {_dense_layer_sql(4, 2, 1)}
SELECT passenger_id, 1 / (1 + exp(-outputs[1])) AS score, (score > 0.5)::BIGINT AS survived_pre
FROM passengers_test LEFT JOIN layer_4 USING (passenger_id)
"""


def _accuracy_sql(labels: str) -> str:
    """Build the metric expressions and FROM clause that evaluate a label table's saved scores."""
    return f"""
        count(error) AS scored_rows, count(*) - count(error) AS unscored_rows,
        avg(((earlier_score > 0.5) = (survived = 1))::INT) FILTER (error IS NOT NULL) AS accuracy,
        avg(error ^ 2) AS mse, sqrt(mse) AS rmse
    FROM (
        SELECT *, CASE WHEN survived IN (0, 1) THEN earlier_score - survived END AS error
        FROM {labels}
    )"""


SCORE_ACCURACY = f"SELECT {_accuracy_sql(table('passenger_labels'))}"

SCORE_ACCURACY_BY_SPLIT = union_all(
    f"SELECT '{split}' AS split, "
    + _accuracy_sql(
        f"{table('passenger_labels')} SEMI JOIN passengers_{split} USING (passenger_id)"
    )
    for split in ("train", "test")
)

PASSENGER_PREDICTIONS_ATTACH = f"""
SELECT passenger_id, passenger_name, (earlier_score > 0.5)::BIGINT AS survived_pre
FROM passengers_test LEFT JOIN {table("passenger_labels")} USING (passenger_id)
"""

PREDICTION_AGREEMENT = f"""
SELECT count(*) FILTER (survived = 1 AND earlier_score > 0.5) AS true_positives,
    count(*) FILTER (survived = 0 AND earlier_score <= 0.5) AS true_negatives,
    count(*) FILTER (survived = 0 AND earlier_score > 0.5) AS false_positives,
    count(*) FILTER (survived = 1 AND earlier_score <= 0.5) AS false_negatives,
    count(*) - true_positives - true_negatives - false_positives - false_negatives AS unscored,
    (true_positives + true_negatives) / nullif(count(*) - unscored, 0) AS agreement
FROM passengers_test LEFT JOIN {table("passenger_labels")} USING (passenger_id)
"""

RUNNING_BATCH_LOSS = f"""
SELECT run_id, epoch_no, batch_no, count(loss) OVER so_far AS batches_counted,
    avg(loss) OVER so_far AS mean_loss
FROM (SELECT DISTINCT * FROM {table("training_log")})
WINDOW so_far AS (PARTITION BY run_id, epoch_no ORDER BY batch_no)
QUALIFY batch_no % 10 = 0
"""
