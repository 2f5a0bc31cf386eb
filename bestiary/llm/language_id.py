"""Language identification with a byte-level CNN, trained on a bounded sample and applied to full texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import text_slices
from bestiary.llm.byte_cnn import ByteCnn, train
from bestiary.llm.frames import (
    broadcast_if_small,
    configure_arrow_batch_size,
    deterministic_uniform,
)
from bestiary.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"
_LETTER = r"\p{L}"


def fit_language_model(
    labelled: DataFrame,
    *,
    max_rows: int = 8_000,
    excerpt_chars: int = 512,
    **train_kwargs,
) -> ByteCnn:
    """Train a classifier that predicts `lang` from `text`, passing `train_kwargs` to `byte_cnn.train`.

    Samples at most `max_rows` distinct texts by hash, stratified evenly by language, and takes
    `excerpt_chars` characters from a random offset in each. Rows with a null language or null or empty
    text are ignored. If no rows remain, the model has no labels.
    """
    rows = labelled.selectExpr("string(lang) AS lang", "string(text) AS text").filter(
        "lang IS NOT NULL"
    )
    counts, num_langs = materialize_with_metrics(
        rows.groupBy("lang").count(), "count(*)"
    )
    fractions = broadcast_if_small(
        counts.select(
            "lang", (max_rows / max(num_langs, 1) / F.col("count")).alias("chance")
        )
    )
    candidates = rows.join(fractions, "lang").withColumn(
        "draw", deterministic_uniform("text") / F.col("chance")
    )
    start = deterministic_uniform("text", "lang") * F.greatest(
        F.length("text") - excerpt_chars, F.lit(0)
    )
    excerpt = F.substring("text", start.cast("int") + 1, excerpt_chars).cast("binary")
    excerpts = (
        candidates.filter("draw < 1 AND text <> ''")
        .select("draw", "lang", excerpt.alias("excerpt"))
        .distinct()
    )
    sample = excerpts.orderBy(*excerpts.columns).limit(max_rows).collect()
    return train(
        [bytes(row.excerpt) for row in sample],
        [row.lang for row in sample],
        **train_kwargs,
    )


def identify_languages(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns with the predicted language and its probability.

    Predictions depend only on the full, untruncated `text`, so duplicate rows get the same result. Text
    that is null or has no letters gets `und` with score 0, as does all text if the model has no labels.
    Ties resolve to the first language in code point order. Empty input returns an empty DataFrame.
    """
    pred = _predict_language(model)
    return configure_arrow_batch_size(docs).withColumns(
        {"lang_pred": pred["language"], "score": pred["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: ByteCnn, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows of `docs` whose language is identified with a score of at least `min_score`.

    The default threshold keeps text that is split evenly between two languages. A model without labels
    can't score text, so in that case only rows without letters are dropped.
    """
    if not model.labels:
        return docs.filter(F.col("text").rlike(_LETTER))
    pred = _predict_language(model)
    return configure_arrow_batch_size(docs).filter(
        (pred["language"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def _predict_language(model: ByteCnn) -> Column:
    @F.arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for chunk in text_slices(texts):
            valid_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts[chunk], _LETTER)
            ).to_numpy()
            if model.labels and len(valid_indices):
                probabilities = model.probabilities(
                    texts[chunk].take(valid_indices).cast(pa.binary()).to_pylist()
                )
                languages[chunk][valid_indices] = np.array(model.labels, object)[
                    probabilities.argmax(axis=1)
                ]
                scores[chunk][valid_indices] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"]
        )

    return predict_language(F.col("text").cast("string"))
