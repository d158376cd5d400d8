"""Language identification of short texts with built-in Spark expressions.

Texts written mostly in a non-Latin script are identified by that script. Latin-script
texts are scored by how many distinct frequent function words of each language they
contain; the language with the most wins. Confidence is the winning
script's share of letters, or the winning language's share of function-word hits.
Everything runs inside the JVM, row by row, with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words per language (ISO 639-1 code), as plain text.
FUNCTION_WORDS = {
    "en": "the and of to in is you that it for on with this are be your at we our have from by an new how",
    "es": "el la de que y en los las del por con una para es su se al lo como más pero sus le ya muy",
    "pt": "o a de que e do da em um para com não uma os no se na por mais as dos como mas ao ele das",
    "fr": "le la de et les des en un une du est que pour dans qui au sur pas plus par avec ce nous vous",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "it": "il di che e la per un in del non una sono della le al con si gli da come anche più ma ha",
    "nl": "de het een van en in is dat op te zijn voor met niet aan er maar om ook als bij dan",
    "tr": "ve bir bu da de için ile çok ne daha gibi olarak ama en kadar sonra var ben sen o",
}

# Scripts that identify a language by themselves: code -> Java regex class body.
SCRIPTS = {
    "ko": r"\p{IsHangul}",
    "ja": r"\p{IsHiragana}\p{IsKatakana}",
    "zh": r"\p{IsHan}",
    "ru": r"\p{IsCyrillic}",
    "ar": r"\p{IsArabic}",
    "hi": r"\p{IsDevanagari}",
    "th": r"\p{IsThai}",
    "el": r"\p{IsGreek}",
}


def _count(text: Column, cls: str) -> Column:
    """Number of characters of the class in the text."""
    return F.length(F.regexp_replace(text, f"[^{cls}]", ""))


def with_language(df: DataFrame, text_col: str, language: str = "language",
                  confidence: str = "confidence") -> DataFrame:
    """Adds ``language`` (a code, 'unknown' when there is no evidence, null for a null
    text) and ``confidence``. Built in stages, so the tokenization and the per-script
    and per-language counts are each computed once per row."""
    t = F.col(text_col)
    s1 = df.withColumns({
        "_words": F.regexp_extract_all(F.lower(t), F.lit(r"(\p{L}+)"), 1),
        "_letters": F.length(F.regexp_replace(t, r"[^\p{L}]", "")),
        # Script counts matter only for texts with characters beyond ASCII.
        "_wide": F.coalesce(t.rlike(r"[^\x00-\x7F]"), F.lit(False)),
    })
    scripts = F.array(*[
        F.struct(F.when(F.col("_wide"), _count(t, cls)).otherwise(F.lit(0)).alias("n"), F.lit(code).alias("code"))
        for code, cls in SCRIPTS.items()
    ])
    words = F.array(*[
        F.struct(F.size(F.array_intersect("_words", F.array(*[F.lit(w) for w in ws.split()]))).alias("n"),
                 F.lit(-i).alias("order"), F.lit(code).alias("code"))
        for i, (code, ws) in enumerate(FUNCTION_WORDS.items())
    ])
    s2 = s1.withColumns({"_scripts": scripts, "_hits": words})
    s3 = s2.withColumns({
        "_bs": F.array_max("_scripts"),
        "_bw": F.array_max("_hits"),
        "_total": F.aggregate("_hits", F.lit(0), lambda acc, x: acc + x["n"]),
    })
    by_script = (F.col("_letters") > 0) & (F.col("_bs.n") * 2 >= F.col("_letters"))
    has_words = F.col("_bw.n") > 0
    lang = (F.when(t.isNull(), F.lit(None)).when(by_script, F.col("_bs.code"))
            .when(has_words, F.col("_bw.code")).otherwise(F.lit("unknown")))
    conf = (F.when(t.isNull(), F.lit(None)).when(by_script, F.col("_bs.n") / F.col("_letters"))
            .when(has_words, F.col("_bw.n") / F.col("_total")).otherwise(F.lit(0.0)))
    out = s3.withColumns({language: lang, confidence: conf.cast("double")})
    return out.drop("_words", "_letters", "_wide", "_scripts", "_hits", "_bs", "_bw", "_total")
