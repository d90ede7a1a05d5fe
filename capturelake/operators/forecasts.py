"""Lightweight models that predict page changes and URL media types to avoid unnecessary downloads."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    min_by,
    mode,
)

from capturelake.functions.expression import quote, quote_all
from capturelake.functions.times import Instant, timestamp_literal
from capturelake.operators.histories import sightings
from capturelake.operators.relational import (
    first_per_key,
    group_by_hashed,
    sort_key,
    splittable_join,
)
from capturelake.operators.selection import captured_in_period, is_success
from capturelake.operators.timeline import Timelines, previous, sum_before
from capturelake.session import materialize

_EXAMPLE_COLUMNS = ("urlkey", "captured_at", "previous_at", "changed")
# At a constant change rate, the odds of a change grow with rate * gap. The features are therefore the logs of the
# gap and of several rate estimates, each smoothed toward a low prior rate for pages with little history.
_CHANGE_FEATURES = (
    "ln(gap_days + 0.01)",
    "ln((changes + 0.5) / (quiet_days + 100))",
    "ln((changes + 0.5) / (days + 100))",
    "ln((changes + 0.5) / (visits - changes + 0.5))",
    "visits / (visits + 2)",
)

_UNKNOWN_TYPES = ("", "unk", "warc/revisit")
# Patterns that extract media type features from a URL key.
_EXTENSION = r"\)[^?]*\.([a-z0-9]+)(?:\?|\z)"
_TOP_FOLDER = r"\)/([^/?0-9]*)"
_FIRST_PARAMETER = r"\?([^=&0-9]*)"
_LAST_WORD = r"(?<![a-z])([a-z]++)[^a-z]*+\z"


def forecast_changes(captures: DataFrame, learn_before: Instant) -> DataFrame:
    """Return the ``changed`` label and predicted ``probability`` for each page revisit from ``learn_before`` onward.

    Features use only the visit time and the page's earlier visits. The model is a logistic regression trained on
    all visits before ``learn_before``.
    """
    successes = captures.filter(is_success())
    timelines = Timelines.of(successes)
    with_previous = timelines.look(
        sightings(successes), earlier=previous("struct(captured_at, digest)")
    )
    visits = with_previous.filter("earlier IS NOT NULL").selectExpr(
        "*",
        "earlier.captured_at AS previous_at",
        "digest != earlier.digest AS changed",
        "unix_seconds(captured_at) - unix_seconds(earlier.captured_at) AS gap",
    )
    with_history = timelines.look(
        visits,
        visits=sum_before("1"),
        changes=sum_before("int(changed)"),
        span=sum_before("gap"),
        quiet=sum_before("if(changed, 0, gap)"),
    ).selectExpr(
        "*",
        "gap / 86400 AS gap_days",
        "span / 86400 AS days",
        "quiet / 86400 AS quiet_days",
    )

    examples = materialize(
        with_history.selectExpr(
            *_EXAMPLE_COLUMNS, f"array({', '.join(_CHANGE_FEATURES)}) AS features"
        )
    )
    is_train = captured_in_period(before=learn_before)
    train_count, changed_count = (
        examples.filter(is_train).agg(count("*"), count_if("changed")).first()
    )
    if 0 < changed_count < train_count:
        probability = _fit_probability_expr(examples.filter(is_train))
    else:
        probability = lit((changed_count + 1) / (train_count + 2))
    return examples.filter(~is_train).select(
        *_EXAMPLE_COLUMNS, probability.alias("probability")
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as a column expression over the ``features`` array."""
    labelled = train_df.select(
        array_to_vector(col("features")).alias("features"),
        expr("double(changed) AS label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(labelled)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def known_media_types(captures: DataFrame) -> DataFrame:
    """Return each page's ``known_type`` (the most common among its successful captures) and ``first_seen`` time."""
    has_valid_type = (
        f"statuscode = 200 AND lower(mimetype) NOT IN ({quote_all(_UNKNOWN_TYPES)})"
    )
    type_counts = captures.groupBy(
        "urlkey", expr(f"if({has_valid_type}, lower(mimetype), NULL) AS type")
    ).agg(count("*").alias("votes"), F.min("captured_at").alias("first_seen"))
    top_type = min_by("type", sort_key("isnull(type)", "-votes", "type"))
    pages = group_by_hashed(type_counts, ["urlkey"]).agg(
        top_type.alias("known_type"), F.min("first_seen").alias("first_seen")
    )
    return pages.select("urlkey", "known_type", "first_seen")


def predict_media_types(captures: DataFrame, learn_before: Instant) -> DataFrame:
    """Return a ``predicted_type`` for each page that has no known type or was first seen from ``learn_before`` onward.

    The model is a decision list. Each URL key feature, such as the extension or top-level directory, maps to the most
    common type among training pages with that feature. A page is classified by its highest-confidence feature.
    """
    pages = materialize(known_media_types(captures))
    is_train = (
        col("known_type").isNotNull()
        & (col("first_seen") < timestamp_literal(learn_before))
    ).eqNullSafe(True)
    train_df = pages.filter(is_train)
    inference_df = pages.filter(~is_train)

    feature_counts = _with_url_features(train_df).groupBy("cue", "known_type").count()
    rules = feature_counts.groupBy("cue").agg(
        min_by("known_type", sort_key("-count", "known_type")).alias("predicted_type"),
        # Smooth with a pseudocount of two errors to avoid overconfidence in rare features.
        (1 - F.max("count") / (F.sum("count") + 2)).alias("doubt"),
    )
    fallback_type = train_df.agg(mode("known_type", deterministic=True)).scalar()
    candidates = splittable_join(
        _with_url_features(inference_df), rules, ["cue"], "left"
    ).drop("cue")
    predictions = first_per_key(candidates, ["urlkey"], ["doubt", "predicted_type"])
    return predictions.select(
        "urlkey",
        "known_type",
        coalesce("predicted_type", fallback_type).alias("predicted_type"),
    )


def _with_url_features(pages: DataFrame) -> DataFrame:
    patterns = {
        "extension": _EXTENSION,
        "folder": _TOP_FOLDER,
        "parameter": _FIRST_PARAMETER,
        "word": _LAST_WORD,
    }
    parts = [
        f"'{name}=' || regexp_extract(urlkey, {quote(pattern)}) AS {name}"
        for name, pattern in patterns.items()
    ]
    features = "array(extension, extension || folder, extension || word, extension || folder || parameter || word)"
    return pages.selectExpr("*", *parts).selectExpr(
        "urlkey", "known_type", f"explode({features}) AS cue"
    )
