"""Layout classification of confirmation texts with Spark ML.

Features are cheap native expressions over the raw and normalized text and
the extracted record (line-end style, stop marker counts and order, keyword
stops, broker name, which fields were found, size and character mix).  A
random forest learns the layout from labelled files and labels every file.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.functions.regex import CI, DIGIT, S
from lading.operators.extract import ALL_FIELDS, extract_loads, flatten_loads
from lading.plans.template import FREIGHT, Template

FEATURES = (
    "n_chars", "n_nonascii", "n_lines", "has_crlf", "n_pickup_markers", "n_delivery_markers",
    "deliveries_out_of_order", "pickups_out_of_order", "n_keyword_stops", "has_section",
    "has_broker", "has_trip", "has_pay", "pay_without_cents", "has_carrier", "has_mc_label",
    "has_contact_label", "n_fields", "n_emphasis",
)


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).cast("double")


def _out_of_order(text: Column, word: str) -> Column:
    nums = F.transform(
        F.regexp_extract_all(text, F.lit(CI + word + f"{S}*#{S}*([0-9]+)"), F.lit(1)),
        lambda x: x.try_cast("decimal(38,0)"),
    )
    return (nums != F.array_sort(nums)).cast("double")


def layout_features(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """``(source_file, <features>)`` per text file."""
    raw = F.coalesce(F.col("text"), F.lit(""))
    base = texts.select(
        "source_file", "text",
        F.length(raw).cast("double").alias("n_chars"),
        F.length(F.regexp_replace(raw, r"[\x{00}-\x{7F}]", "")).cast("double").alias("n_nonascii"),
        _count(raw, r"\n").alias("n_lines"),
        raw.contains("\r\n").cast("double").alias("has_crlf"),
        _count(raw, CI + f"Pick{S}?up{S}*#{S}*{DIGIT}+").alias("n_pickup_markers"),
        _count(raw, CI + f"Delivery{S}*#{S}*{DIGIT}+").alias("n_delivery_markers"),
        _out_of_order(raw, "Delivery").alias("deliveries_out_of_order"),
        _out_of_order(raw, f"Pick{S}?up").alias("pickups_out_of_order"),
        _count(raw, CI + f"(?:Pickup|Delivery){S}+Customer").alias("n_keyword_stops"),
        raw.rlike(CI + r"Total\W*(?:To|Carrier)\W*Pay\W*\$[0-9,]+(?![0-9,]*\.[0-9])")
        .cast("double").alias("pay_without_cents"),
        raw.rlike(CI + r"MC\W*#").cast("double").alias("has_mc_label"),
        raw.rlike(CI + "Contact").cast("double").alias("has_contact_label"),
        _count(raw, r"\*\*").alias("n_emphasis"),
    )
    rec = flatten_loads(extract_loads(base, template, keep=tuple(c for c in base.columns
                                                               if c != "text")))
    filled = sum((F.col(f) != "").cast("int") for f in ALL_FIELDS)
    return rec.select(
        "source_file", *[c for c in base.columns if c not in ("source_file", "text")],
        (F.col("broker_address") != "").cast("double").alias("has_section"),
        (F.col("broker_name") != "").cast("double").alias("has_broker"),
        (F.col("loadConfirmationNumber") != "").cast("double").alias("has_trip"),
        (F.col("totalCarrierPay") != "").cast("double").alias("has_pay"),
        (F.col("carrier_mc") != "").cast("double").alias("has_carrier"),
        filled.cast("double").alias("n_fields"),
    )


def fit_layout_model(features: DataFrame, labels: DataFrame, seed: int = 7,
                     num_trees: int = 60) -> PipelineModel:
    """Train on the labelled files (``labels``: ``source_file, layout``)."""
    train = features.join(labels, "source_file")
    indexer = StringIndexer(inputCol="layout", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=num_trees, maxDepth=10, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_layout",
                      labels=indexer.labels),
    ])
    return pipeline.fit(train)


def classify_layouts(texts: DataFrame, labels: DataFrame, template: Template = FREIGHT,
                     seed: int = 7) -> DataFrame:
    """``(source_file, layout)`` for every text file."""
    feats = layout_features(texts, template).persist()
    model = fit_layout_model(feats, labels, seed)
    scored = model.stages[1].transform(feats)
    scored = model.stages[2].transform(scored)
    scored = model.stages[3].transform(scored)
    return scored.select("source_file", F.col("predicted_layout").alias("layout"))
