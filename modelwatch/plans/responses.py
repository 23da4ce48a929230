"""LLM evaluation jobs over logged responses: extraction, scores, token likelihoods and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelwatch.operators import responses as R
from modelwatch.session import new_output_dir
from modelwatch.sources.tables import read_table

GRADER_INSTRUCTION = "Rate the answer from 0 to 10 and explain briefly."


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "llm_responses")


def extract_responses(spark: SparkSession, root: str) -> DataFrame:
    """Answer text and finish reason pulled out of the three response shapes."""
    return R.with_output(_responses(spark, root)).select("response_id", "model_name", "output_text",
                                                         "finish_reason")


# DuckDB: the same three shapes, NULL for text that is not valid JSON.
_OUTPUT_CTE = """resp AS (
  SELECT *, CASE WHEN json_valid(raw_response) THEN raw_response END AS j FROM llm_responses),
outp AS (
  SELECT *,
    coalesce(json_extract_string(j, '$.choices[0].text'), json_extract_string(j, '$.choices[0].message.content'),
             json_extract_string(j, '$.generations[0].text')) AS output_text,
    CASE WHEN json_extract_string(j, '$.choices[0].text') IS NOT NULL
              OR json_extract_string(j, '$.choices[0].message.content') IS NOT NULL
         THEN json_extract_string(j, '$.choices[0].finish_reason')
         WHEN json_extract_string(j, '$.generations[0].text') IS NOT NULL
         THEN json_extract_string(j, '$.generations[0].finish_reason') END AS finish_reason
  FROM resp)"""

EXTRACT_RESPONSES_SQL = f"""WITH {_OUTPUT_CTE}
SELECT response_id, model_name, output_text, finish_reason FROM outp"""


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Each prompt and its answer wrapped into (system, user) chat messages for a grader model."""
    rows = R.with_output(_responses(spark, root)).where(F.col("output_text").isNotNull())
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(GRADER_INSTRUCTION).alias("content")),
        F.struct(F.lit("user").alias("role"), F.concat(F.col("user_input"), F.col("output_text")).alias("content")))
    return rows.select("response_id", messages.alias("messages"))


def readability(spark: SparkSession, root: str) -> DataFrame:
    """Flesch reading ease of every logged answer."""
    return R.scored(_responses(spark, root)).select("response_id", "readability")


_READABILITY_EXPR = """CASE WHEN output_text IS NULL OR len(regexp_extract_all(output_text, '[\\p{L}\\p{N}]+')) = 0 THEN NULL
  ELSE 206.835 - 1.015 * len(regexp_extract_all(output_text, '[\\p{L}\\p{N}]+'))
                   / greatest(1, len(regexp_extract_all(output_text, '[.!?]+')))
       - 84.6 * list_sum(list_transform(regexp_extract_all(output_text, '[\\p{L}\\p{N}]+'),
                                        lambda w: greatest(1, len(regexp_extract_all(lower(w), '[aeiouy]+')))))
                / len(regexp_extract_all(output_text, '[\\p{L}\\p{N}]+')) END"""

_CORRECT_EXPR = """CASE WHEN expected_answer IS NULL OR output_text IS NULL THEN NULL
  ELSE list_bool_and(list_transform(
         list_filter(regexp_split_to_array(replace(expected_answer, ',', ''), '\\s+'), lambda w: length(w) > 0),
         lambda w: contains(lower(output_text), lower(w)))) IS NOT FALSE END"""

_FEEDBACK_EXPR = """coalesce(list_max(list_filter(range(0, 11),
    lambda i: contains(replace(grader_feedback, 'out of 10', ''), CAST(i AS VARCHAR)))), -1)::INTEGER"""

_SCORED_CTE = f"""{_OUTPUT_CTE},
scored AS (SELECT *, {_READABILITY_EXPR} AS readability, {_CORRECT_EXPR} AS correct,
                  {_FEEDBACK_EXPR} AS feedback_score FROM outp)"""

READABILITY_SQL = f"""WITH {_SCORED_CTE}
SELECT response_id, readability FROM scored"""


def answer_correctness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each logged answer contains every word of the expected answer."""
    return R.scored(_responses(spark, root)).select("response_id", "correct")


ANSWER_CORRECTNESS_SQL = f"""WITH {_SCORED_CTE}
SELECT response_id, correct FROM scored"""


def feedback_score(spark: SparkSession, root: str) -> DataFrame:
    """Numeric score parsed from each grader's free-text feedback (-1 when none)."""
    return R.scored(_responses(spark, root)).select("response_id", "feedback_score")


FEEDBACK_SCORE_SQL = f"""WITH {_SCORED_CTE}
SELECT response_id, feedback_score FROM scored"""


def token_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Each generated token paired with its probability, by position."""
    return R.token_rows(_responses(spark, root))


_TOKENS_CTE = """tok AS (
  SELECT response_id, model_name, unnest(range(0, len(t))) AS position, unnest(t) AS token, unnest(lp) AS lp
  FROM (SELECT response_id, model_name,
               CAST(json_extract(raw_response, '$.choices[0].logprobs.tokens') AS VARCHAR[]) AS t,
               CAST(json_extract(raw_response, '$.choices[0].logprobs.token_logprobs') AS DOUBLE[]) AS lp
        FROM llm_responses WHERE json_valid(raw_response)
          AND json_extract(raw_response, '$.choices[0].logprobs') IS NOT NULL
          AND json_type(json_extract(raw_response, '$.choices[0].logprobs')) <> 'NULL'))"""

TOKEN_LIKELIHOODS_SQL = f"""WITH {_TOKENS_CTE}
SELECT response_id, position::INTEGER AS position, token, exp(lp) AS likelihood FROM tok"""


def top_k_tokens(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k likeliest alternatives at each generated position (ties by token text)."""
    parsed = _responses(spark, root).withColumn(
        "_top", F.get(R.parse_response("raw_response")["choices"], 0)["logprobs"]["top_logprobs"])
    per_pos = parsed.where(F.col("_top").isNotNull()).select(
        "response_id", F.posexplode("_top").alias("position", "_m"))

    def order(a, b):
        return (F.when(a["value"] > b["value"], F.lit(-1)).when(a["value"] < b["value"], F.lit(1))
                .when(a["key"] < b["key"], F.lit(-1)).when(a["key"] > b["key"], F.lit(1)).otherwise(F.lit(0)))

    best = F.slice(F.array_sort(F.map_entries("_m"), order), 1, k)
    return (per_pos.select("response_id", F.col("position").cast("int"), F.posexplode(best).alias("_i", "_e"))
            .select("response_id", "position", (F.col("_i") + 1).cast("int").alias("rank"),
                    F.col("_e.key").alias("token"), F.exp(F.col("_e.value")).alias("likelihood")))


TOP_K_TOKENS_SQL = """WITH pos AS (
  SELECT response_id, unnest(range(0, len(m))) AS position, unnest(m) AS m
  FROM (SELECT response_id, CAST(json_extract(raw_response, '$.choices[0].logprobs.top_logprobs') AS JSON[]) AS m
        FROM llm_responses WHERE json_valid(raw_response)
          AND json_type(json_extract(raw_response, '$.choices[0].logprobs.top_logprobs')) = 'ARRAY')),
e AS (SELECT response_id, position, unnest(json_keys(m)) AS token, m FROM pos),
v AS (SELECT response_id, position, token, CAST(json_extract(m, '$."' || token || '"') AS DOUBLE) AS lp FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY response_id, position ORDER BY lp DESC, token) AS rank FROM v)
SELECT response_id, position::INTEGER AS position, rank::INTEGER AS rank, token, exp(lp) AS likelihood
FROM r WHERE rank <= 3"""


def sequence_stats(spark: SparkSession, root: str) -> DataFrame:
    """Length, mean likelihood and spikiness (mean absolute neighbour difference) per token sequence."""
    toks = R.token_rows(_responses(spark, root))
    w = Window.partitionBy("response_id").orderBy("position")
    diffs = toks.withColumn("_d", F.abs(F.col("likelihood") - F.lag("likelihood").over(w)))
    return diffs.groupBy("response_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_tokens"), F.avg("likelihood").alias("mean_likelihood"),
        F.avg("_d").alias("spikiness"))


SEQUENCE_STATS_SQL = f"""WITH {_TOKENS_CTE},
d AS (SELECT *, abs(exp(lp) - lag(exp(lp)) OVER (PARTITION BY response_id ORDER BY position)) AS dd FROM tok)
SELECT response_id, count(*)::INTEGER AS n_tokens, avg(exp(lp)) AS mean_likelihood, avg(dd) AS spikiness
FROM d GROUP BY response_id"""


def likelihood_by_correctness(spark: SparkSession, root: str) -> DataFrame:
    """Mean token probability by model, answer correctness (NULL a group) and position."""
    rows = R.scored(_responses(spark, root))
    toks = R.token_rows(rows, ("model_name", "correct"))
    return toks.groupBy("model_name", "correct", "position").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("likelihood").alias("avg_likelihood"))


LIKELIHOOD_BY_CORRECTNESS_SQL = f"""WITH {_SCORED_CTE}, {_TOKENS_CTE}
SELECT tok.model_name, s.correct, tok.position::INTEGER AS position, count(*)::BIGINT AS n,
       avg(exp(tok.lp)) AS avg_likelihood
FROM tok JOIN scored s USING (response_id) GROUP BY ALL"""


def compare_llm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Feedback-score and readability histograms per model (non-empty buckets)."""
    rows = R.scored(_responses(spark, root))
    fb = rows.select("model_name", F.lit("feedback").alias("metric"),
                     F.col("feedback_score").cast("double").alias("bucket"))
    rd = rows.where(F.col("readability").isNotNull()).select(
        "model_name", F.lit("readability").alias("metric"),
        (F.floor(F.col("readability") / 10) * 10).cast("double").alias("bucket"))
    return fb.unionByName(rd).groupBy("model_name", "metric", "bucket").agg(
        F.count(F.lit(1)).cast("long").alias("count"))


COMPARE_LLM_SCORES_SQL = f"""WITH {_SCORED_CTE}
SELECT model_name, 'feedback' AS metric, feedback_score::DOUBLE AS bucket, count(*)::BIGINT AS count
FROM scored GROUP BY ALL
UNION ALL
SELECT model_name, 'readability', floor(readability / 10) * 10, count(*)::BIGINT
FROM scored WHERE readability IS NOT NULL GROUP BY ALL"""


def feedback_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How readability relates to grader feedback, by model and correctness."""
    rows = R.scored(_responses(spark, root)).where(
        F.col("readability").isNotNull() & (F.col("feedback_score") != -1))
    var = F.var_pop("readability")
    return rows.groupBy("model_name", "correct").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("readability").alias("avg_readability"),
        F.avg(F.col("feedback_score").cast("double")).alias("avg_feedback"),
        F.when(var == 0, F.lit(None)).otherwise(F.covar_pop("readability", F.col("feedback_score").cast("double"))
                                                / var).alias("slope"))


FEEDBACK_DRIVERS_SQL = f"""WITH {_SCORED_CTE}
SELECT model_name, correct, count(*)::BIGINT AS n, avg(readability) AS avg_readability,
       avg(feedback_score::DOUBLE) AS avg_feedback,
       CASE WHEN var_pop(readability) = 0 THEN NULL ELSE covar_pop(readability, feedback_score) / var_pop(readability) END AS slope
FROM scored WHERE readability IS NOT NULL AND feedback_score <> -1 GROUP BY ALL"""


def llm_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Score every answer, write the scored table, and compare models and splits."""
    rows = R.scored(_responses(spark, root)).drop("_r")
    out = new_output_dir(spark, "llm-scored")
    rows.write.mode("overwrite").parquet(out)
    stored = spark.read.schema(rows.schema).parquet(out)
    return stored.groupBy("model_name", "split").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("readability").alias("avg_readability"),
        F.avg(F.col("correct").cast("double")).alias("correct_rate"),
        F.avg(F.when(F.col("feedback_score") != -1, F.col("feedback_score").cast("double"))).alias("avg_feedback"),
        F.avg(F.when(F.col("finish_reason").isNotNull(), (F.col("finish_reason") == "length").cast("double")))
        .alias("length_share"))


LLM_COMPARISON_REPORT_SQL = f"""WITH {_SCORED_CTE}
SELECT model_name, split, count(*)::BIGINT AS n, avg(readability) AS avg_readability,
       avg(correct::DOUBLE) AS correct_rate, avg(CASE WHEN feedback_score <> -1 THEN feedback_score::DOUBLE END) AS avg_feedback,
       avg(CASE WHEN finish_reason IS NOT NULL THEN (finish_reason = 'length')::DOUBLE END) AS length_share
FROM scored GROUP BY ALL"""


def sample_rows(spark: SparkSession, root: str, n: int = 50, seed: int = 7) -> DataFrame:
    """Exactly min(n, rows) prompts per split, chosen by a seeded hash of response_id.

    ``row_number() <= n`` over a per-split order lets Spark keep a top-n per
    partition before the shuffle, so no split is sorted whole in one task.
    """
    rows = _responses(spark, root).select("split", "response_id", "user_input")
    w = Window.partitionBy("split").orderBy(F.xxhash64(F.lit(seed), "response_id"), "response_id")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
