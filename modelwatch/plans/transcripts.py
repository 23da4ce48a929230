"""Transcript classifier jobs: cleaning, tokens, TF-IDF, label encoding and classifier metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelwatch.functions.codes import sanitize_class_name
from modelwatch.functions.text import STOP_WORDS, drop_stop_words, tokens
from modelwatch.functions.timecols import utc_date
from modelwatch.operators import text as TX
from modelwatch.operators import text_model as TM
from modelwatch.operators.metrics import ratio
from modelwatch.session import new_output_dir
from modelwatch.sources.tables import read_table, together_by_key
from modelwatch.spec import TRANSCRIPT_CLASS_COLUMNS, TRANSCRIPT_CLASS_NAMES


def _transcripts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transcript_inferences")


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return TX.clean_labelled(_transcripts(spark, root), "transcription", "medical_specialty", TRANSCRIPT_CLASS_NAMES)


def clean_labelled_text(spark: SparkSession, root: str) -> DataFrame:
    """Complete transcripts with trimmed, lower-cased text and a target specialty."""
    return cleaned(spark, root)


_NAMES_SQL = ", ".join(f"'{n}'" for n in TRANSCRIPT_CLASS_NAMES)
_CLEAN_CTE = f"""clean AS (
  SELECT inference_id, lower(regexp_replace(transcription, '^\\s+|\\s+$', '', 'g')) AS transcription,
         lower(regexp_replace(medical_specialty, '^\\s+|\\s+$', '', 'g')) AS medical_specialty
  FROM transcript_inferences WHERE transcription IS NOT NULL AND medical_specialty IS NOT NULL),
kept AS (SELECT * FROM clean WHERE medical_specialty IN ({_NAMES_SQL}))"""

CLEAN_LABELLED_TEXT_SQL = f"""WITH {_CLEAN_CTE}
SELECT inference_id, transcription, medical_specialty FROM kept"""


def tokenize_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transcripts with stop words removed, tokens rejoined by single spaces."""
    docs = cleaned(spark, root)
    return docs.select("inference_id", F.array_join(drop_stop_words(tokens("transcription")), " ").alias("text"))


_STOPS_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)
_TOKENS_EXPR = "list_filter(regexp_split_to_array(transcription, '[^\\p{L}\\p{N}_]+'), lambda t: length(t) > 0)"

TOKENIZE_STOPWORDS_SQL = f"""WITH {_CLEAN_CTE}
SELECT inference_id, array_to_string(list_filter({_TOKENS_EXPR}, lambda t: NOT list_contains([{_STOPS_SQL}], t)), ' ') AS text
FROM kept"""


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights of cleaned transcripts with document-frequency limits and 1,000 terms."""
    return TX.tfidf(cleaned(spark, root), "transcription")


TFIDF_SQL = f"""WITH {_CLEAN_CTE},
n AS (SELECT count(*) AS n FROM kept),
tok AS (SELECT inference_id, unnest(list_filter({_TOKENS_EXPR},
                 lambda t: length(t) >= 2 AND NOT list_contains([{_STOPS_SQL}], t))) AS term FROM kept),
tf AS (SELECT inference_id, term, count(*) AS tf FROM tok GROUP BY ALL),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term),
vocab AS (SELECT term, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM st, n
          WHERE df >= 0.001 * n.n AND df <= 0.7 * n.n ORDER BY total DESC, term LIMIT 1000),
w AS (SELECT tf.inference_id, tf.term, tf.tf * vocab.idf AS w FROM tf JOIN vocab USING (term))
SELECT inference_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY inference_id)) AS weight FROM w"""


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical label index and balanced class weight n/(k*n_c) of the cleaned specialties."""
    counts = cleaned(spark, root).groupBy("medical_specialty").agg(F.count(F.lit(1)).alias("n_rows"))
    w_all = Window.partitionBy()
    # One row per label: a handful of rows in a single window partition.
    return counts.select(
        "medical_specialty", (F.row_number().over(Window.orderBy("medical_specialty")) - 1).cast("int")
        .alias("label_index"), F.col("n_rows").cast("long"),
        (F.sum("n_rows").over(w_all) / (F.count(F.lit(1)).over(w_all) * F.col("n_rows"))).alias("weight"))


ENCODE_LABELS_SQL = f"""WITH {_CLEAN_CTE},
c AS (SELECT medical_specialty, count(*) AS n FROM kept GROUP BY 1)
SELECT medical_specialty, (row_number() OVER (ORDER BY medical_specialty) - 1)::INTEGER AS label_index,
       n::BIGINT AS n_rows, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c"""


def _top_column(columns=TRANSCRIPT_CLASS_COLUMNS) -> tuple[Column, Column]:
    """(name of the first column holding the row's largest value, that value)."""
    top = F.greatest(*[F.col(c) for c in columns])
    name = F.coalesce(*[F.when(F.col(c) == top, F.lit(c)) for c in columns])
    return name, top


def top_class(spark: SparkSession, root: str) -> DataFrame:
    """Best class column and its probability for each transcript inference."""
    name, top = _top_column()
    return _transcripts(spark, root).select("inference_id", name.alias("top_column"), top.alias("top_score"))


_GREATEST_SQL = f"greatest({', '.join(TRANSCRIPT_CLASS_COLUMNS)})"
_TOP_NAME_SQL = "CASE " + " ".join(f"WHEN {c} = {_GREATEST_SQL} THEN '{c}'" for c in TRANSCRIPT_CLASS_COLUMNS) + " END"
_TOP_CLASS_SQL = "CASE " + " ".join(f"WHEN {c} = {_GREATEST_SQL} THEN '{n}'"
                                    for c, n in zip(TRANSCRIPT_CLASS_COLUMNS, TRANSCRIPT_CLASS_NAMES)) + " END"

TOP_CLASS_SQL = f"""SELECT inference_id, {_TOP_NAME_SQL} AS top_column, {_GREATEST_SQL} AS top_score
FROM transcript_inferences"""


def sanitize_class_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw specialty label beside its column-safe name."""
    raw = _transcripts(spark, root).where(F.col("medical_specialty").isNotNull()) \
        .select(F.col("medical_specialty").alias("raw")).distinct()
    return raw.select("raw", sanitize_class_name("raw").alias("clean"))


SANITIZE_CLASS_NAMES_SQL = """SELECT DISTINCT medical_specialty AS raw,
  replace(replace(replace(replace(medical_specialty, '/', ''), '-', ''), '.', ''), ' ', '_') AS clean
FROM transcript_inferences WHERE medical_specialty IS NOT NULL"""


def _truth_and_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a known truth class, its predicted class, and the truth's probability."""
    name_of = F.create_map(*[x for c, n in zip(TRANSCRIPT_CLASS_COLUMNS, TRANSCRIPT_CLASS_NAMES)
                             for x in (F.lit(c), F.lit(n))])
    p_of_truth = F.coalesce(*[F.when(F.col("truth") == n, F.col(c))
                              for c, n in zip(TRANSCRIPT_CLASS_COLUMNS, TRANSCRIPT_CLASS_NAMES)])
    name, _ = _top_column()
    rows = _transcripts(spark, root).withColumn("truth", F.lower(F.trim(F.col("medical_specialty"))))
    rows = rows.where(F.col("truth").isin(list(TRANSCRIPT_CLASS_NAMES)))
    return rows.select("inference_id", "inference_timestamp", "truth",
                       F.element_at(name_of, name).alias("predicted"), p_of_truth.alias("p_true"))


def f1_score(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and F1 of the top class, plus their support-weighted means."""
    rows = _truth_and_prediction(spark, root)
    support = rows.groupBy(F.col("truth").alias("class")).agg(F.count(F.lit(1)).alias("support"),
                                                              F.count_if(F.col("predicted") == F.col("truth"))
                                                              .alias("tp"))
    predicted = rows.groupBy(F.col("predicted").alias("class")).agg(F.count(F.lit(1)).alias("n_pred"))
    per = support.join(predicted, "class", "left").fillna(0, ["n_pred"])
    fp = F.col("n_pred") - F.col("tp")
    fn = F.col("support") - F.col("tp")
    per = per.select("class", F.col("support").cast("long"), ratio(F.col("tp"), F.col("n_pred")).alias("precision"),
                     ratio(F.col("tp"), F.col("support")).alias("recall"),
                     ratio(2 * F.col("tp"), 2 * F.col("tp") + fp + fn).alias("f1"))
    weighted = per.agg(
        F.lit("weighted").alias("class"), F.sum("support").cast("long").alias("support"),
        *[(F.sum(F.col("support") * F.coalesce(F.col(m), F.lit(0.0))) / F.sum("support")).alias(m)
          for m in ("precision", "recall", "f1")])
    return per.unionByName(weighted)


_TRUTH_CTE = f"""tp AS (
  SELECT inference_id, inference_timestamp, lower(trim(medical_specialty)) AS truth, {_TOP_CLASS_SQL} AS predicted,
         CASE lower(trim(medical_specialty)) {' '.join(f"WHEN '{n}' THEN {c}" for c, n in zip(TRANSCRIPT_CLASS_COLUMNS, TRANSCRIPT_CLASS_NAMES))} END AS p_true
  FROM transcript_inferences WHERE lower(trim(medical_specialty)) IN ({_NAMES_SQL}))"""

F1_SCORE_SQL = f"""WITH {_TRUTH_CTE},
s AS (SELECT truth AS class, count(*) AS support, count(*) FILTER (WHERE predicted = truth) AS tp FROM tp GROUP BY 1),
p AS (SELECT predicted AS class, count(*) AS n_pred FROM tp GROUP BY 1),
per AS (SELECT s.class, s.support, s.tp::DOUBLE / nullif(coalesce(p.n_pred, 0), 0) AS precision,
               s.tp::DOUBLE / s.support AS recall,
               2.0 * s.tp / nullif(2 * s.tp + (coalesce(p.n_pred, 0) - s.tp) + (s.support - s.tp), 0) AS f1
        FROM s LEFT JOIN p USING (class))
SELECT class, support::BIGINT AS support, precision, recall, f1 FROM per
UNION ALL
SELECT 'weighted', sum(support)::BIGINT, sum(support * coalesce(precision, 0)) / sum(support),
       sum(support * coalesce(recall, 0)) / sum(support), sum(support * coalesce(f1, 0)) / sum(support) FROM per"""


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Per day: mean log loss of the truth's probability (floored at 1e-15) and top-1 accuracy."""
    rows = _truth_and_prediction(spark, root)
    return rows.groupBy(utc_date("inference_timestamp").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(-F.log(F.greatest(F.col("p_true"), F.lit(1e-15)))).alias("loss"),
        F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("accuracy"))


CROSS_ENTROPY_SQL = f"""WITH {_TRUTH_CTE}
SELECT CAST(inference_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n,
       avg(-ln(greatest(p_true, 1e-15))) AS loss, avg(CASE WHEN predicted = truth THEN 1.0 ELSE 0.0 END) AS accuracy
FROM tp GROUP BY 1"""


def text_classifier_training(spark: SparkSession, root: str, folds: int = 3, seed: int = 13) -> DataFrame:
    """Train and tune a specialty forest on TF-IDF features of cleaned transcripts, then score them.

    Writes the cleaned training table; saves the vocabulary, the label index
    and the tuned model together. Labels are indexed alphabetically and
    weighted n/(k*n_c); 10 settings are searched by 3-fold cross-validation
    on accuracy.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import IndexToString, StringIndexer
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    out = new_output_dir(spark, "text-classifier")
    docs = cleaned(spark, root)
    docs.write.mode("overwrite").parquet(f"{out}/training")
    docs = spark.read.parquet(f"{out}/training")
    vocab = TX.tfidf_vocabulary(docs, "transcription")
    vocab.write.mode("overwrite").parquet(f"{out}/model/vocabulary")
    vocab = spark.read.parquet(f"{out}/model/vocabulary")
    weights = encode_labels(spark, root).select("medical_specialty", F.col("weight").alias("class_weight"))
    rows = (TX.tfidf_vectors(docs, "transcription", vocab).join(docs, "inference_id")
            # One weight per kept specialty: at most the ten listed classes.
            .join(F.broadcast(weights), "medical_specialty").drop("transcription"))
    # Every fold and setting reads the features again, so they are stored once, in files enough for every core.
    together_by_key(rows, "inference_id").write.parquet(f"{out}/features")
    rows = spark.read.schema(rows.schema).parquet(f"{out}/features")
    indexer = StringIndexer(inputCol="medical_specialty", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    indexer.write().overwrite().save(f"{out}/model/labels")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="class_weight", seed=seed)
    grid = (ParamGridBuilder().addGrid(forest.maxDepth, [4, 6, 8, 10, 12]).addGrid(forest.numTrees, [20, 40])
            .build())
    search = CrossValidator(estimator=forest, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=4,
                            evaluator=MulticlassClassificationEvaluator(metricName="accuracy"))
    indexed = indexer.transform(rows)
    best = search.fit(indexed).bestModel
    best.write().overwrite().save(f"{out}/model/forest")
    names = IndexToString(inputCol="prediction", outputCol="predicted_specialty", labels=indexer.labels)
    scored = names.transform(best.transform(indexed))
    return scored.select("inference_id", "predicted_specialty",
                         F.array_max(vector_to_array("probability")).alias("probability"))


def _text_model(spark: SparkSession, root: str) -> TM.TextModel:
    return TM.load_text_model(read_table(spark, root, "text_model"), [c.removeprefix("p_") for c in TRANSCRIPT_CLASS_COLUMNS])


def transcript_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of every transcript by the supplied text model, logged beside its true label."""
    scored = TM.score_texts(_transcripts(spark, root), _text_model(spark, root), "transcription",
                            ["inference_id", "inference_timestamp", "medical_specialty"])
    return TM.log_scores(scored, new_output_dir(spark, "transcript-scores"), "medical_specialty")


_TERM_WEIGHTS_SQL = ", ".join(f"sum(n * coalesce({c.replace('p_', 'w_', 1)}, 0)) / sqrt(sum(n * n)) AS {c}" for c in TRANSCRIPT_CLASS_COLUMNS)
_EXP_SUM_SQL = " + ".join(f"exp(coalesce(s.{c}, 0))" for c in TRANSCRIPT_CLASS_COLUMNS)

TRANSCRIPT_SCORING_SQL = f"""WITH words AS (
  SELECT inference_id, unnest(regexp_extract_all(lower(transcription), '[\\p{{L}}\\p{{Nd}}_]+')) AS term FROM transcript_inferences),
counts AS (SELECT inference_id, term, count(*) AS n FROM words GROUP BY ALL),
s AS (SELECT inference_id, {_TERM_WEIGHTS_SQL} FROM counts JOIN text_model USING (term) GROUP BY 1),
p AS (SELECT t.inference_id, t.inference_timestamp, {", ".join(f"exp(coalesce(s.{c}, 0)) / ({_EXP_SUM_SQL}) AS {c}" for c in TRANSCRIPT_CLASS_COLUMNS)},
             replace(replace(replace(replace(medical_specialty, '/', ''), '-', ''), '.', ''), ' ', '_') AS truth
      FROM transcript_inferences t LEFT JOIN s USING (inference_id) WHERE t.transcription IS NOT NULL)
SELECT * EXCLUDE (truth), substr({_TOP_NAME_SQL}, 3) AS top_class, truth FROM p"""


def explain_text(spark: SparkSession, root: str, n_samples: int = 1000) -> DataFrame:
    """Attributions of the words of every transcript that the supplied text model knows, from masked variants."""
    return TM.explain_texts(_transcripts(spark, root), _text_model(spark, root), "transcription", n_samples)
