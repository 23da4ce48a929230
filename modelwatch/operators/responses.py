"""Logged LLM responses: parsing the three response shapes and per-token likelihoods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.functions.text import answer_correct, feedback_score, readability

LOGPROBS = T.StructType([
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("token_logprobs", T.ArrayType(T.DoubleType())),
    T.StructField("top_logprobs", T.ArrayType(T.MapType(T.StringType(), T.DoubleType()))),
])
RESPONSE = T.StructType([
    T.StructField("choices", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("finish_reason", T.StringType()),
        T.StructField("message", T.StructType([T.StructField("role", T.StringType()),
                                               T.StructField("content", T.StringType())])),
        T.StructField("logprobs", LOGPROBS),
    ]))),
    T.StructField("generations", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("finish_reason", T.StringType()),
    ]))),
])


def parse_response(raw: Column | str) -> Column:
    """The response JSON as a struct; NULL for NULL or unparsable text."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.from_json(col, RESPONSE, {"mode": "PERMISSIVE"})


def with_output(df: DataFrame, raw: str = "raw_response") -> DataFrame:
    """Add ``_r`` (parsed), ``output_text`` and ``finish_reason`` from the first shape present."""
    parsed = df.withColumn("_r", parse_response(raw))
    c0 = F.get(F.col("_r.choices"), 0)
    g0 = F.get(F.col("_r.generations"), 0)
    text = F.coalesce(c0["text"], c0["message"]["content"], g0["text"])
    reason = (F.when(c0["text"].isNotNull() | c0["message"]["content"].isNotNull(), c0["finish_reason"])
              .otherwise(g0["finish_reason"]))
    return parsed.withColumn("output_text", text).withColumn(
        "finish_reason", F.when(text.isNotNull(), reason).otherwise(F.lit(None).cast("string")))


def scored(df: DataFrame) -> DataFrame:
    """Responses with output, readability, correctness and the grader's score."""
    out = with_output(df)
    return out.withColumns({
        "readability": readability("output_text"),
        "correct": answer_correct("expected_answer", "output_text"),
        "feedback_score": feedback_score("grader_feedback"),
    })


def token_rows(df: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """(keep..., position, token, likelihood) for responses carrying token log-probabilities."""
    parsed = df.withColumn("_lp", F.get(F.col("_r.choices"), 0)["logprobs"]) if "_r" in df.columns else \
        df.withColumn("_lp", F.get(parse_response("raw_response")["choices"], 0)["logprobs"])
    zipped = F.arrays_zip(F.col("_lp.tokens").alias("token"), F.col("_lp.token_logprobs").alias("lp"))
    return (parsed.where(F.col("_lp").isNotNull())
            .select(*keep, F.posexplode(zipped).alias("position", "_t"))
            .select(*keep, F.col("position").cast("int"), F.col("_t.token").alias("token"),
                    F.exp(F.col("_t.lp")).alias("likelihood")))
