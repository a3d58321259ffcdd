"""Language identification by compression.

A text compresses best with the dictionary of its own language.  For each language a
bounded sample of labelled texts becomes a raw-content zstandard dictionary; a text is
compressed with every dictionary, piece by piece, and the smallest total size wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.frames import rows_where, with_text_columns

UNKNOWN = "und"
#: Labelled texts sampled for each language, and the characters taken from each of them.
SAMPLE_TEXTS, SAMPLE_CHARS = 160, 600
#: Bytes compressed at once: short, so that the dictionary and not the text's own past decides.
PIECE_BYTES = 1024
#: Smallest lead over the second language, as a share of the compressed size.
MARGIN = 0.005

#: ASCII letters in small, characters beyond ASCII as they are, and all else as blanks.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: str) -> bytes:
    """The words of a text in small letters, with single blanks, so that only spelling counts."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def _settings() -> zstandard.ZstdCompressionParameters:
    """Short matches count, since languages differ in syllables more than in long phrases."""
    return zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=16, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Dictionary content for each language, from at most ``texts`` of its texts.

    The sample is drawn by a hash of the text, so the same rows always give the same
    dictionaries.  Of each sampled text one stretch of ``chars`` characters is taken.
    """
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).where("lang is not null and text rlike '[\\\\p{L}]'")
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    drawn = rows.select("lang", draw.alias("draw"), F.substring("text", start, F.lit(chars)).alias("piece")).distinct()
    # First within parts of each language, so that no task gets a share of every other task's rows.
    part, first = F.pmod("draw", F.lit(64)), lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy("draw", "piece"))
    some = drawn.withColumn("part", part).withColumn("place", first("lang", "part")).where(F.col("place") <= texts)
    ranked = some.withColumn("place", first("lang")).where(F.col("place") <= texts)
    found: dict[str, list[str]] = {}
    for r in ranked.orderBy("lang", "place").collect():
        found.setdefault(r["lang"], []).append(r["piece"])
    return {name: b"\n".join(map(plain_words, pieces)).ljust(8) for name, pieces in found.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = MARGIN) -> DataFrame:
    """Add lang_pred, score (0 to 1) and lang_rejected to each document.

    lang_pred is the language whose dictionary compresses the whole text best; ties go to
    the first name.  score is the winner's lead over the second, 1 meaning a lead of a tenth
    of the size or more.  Leads below ``margin`` are rejected.  A null text, or one without
    letters, is 'und' with score 0 and rejected; so is every text when no language was
    learned.  With a single language every text with letters is taken for it.
    """
    names = sorted(dictionaries)

    def start():
        import regex

        letter = regex.compile(r"\p{L}")
        coders = []
        for name in names:
            known = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=_settings())
            coders.append(zstandard.ZstdCompressor(dict_data=known, compression_params=_settings()).compress)

        def step(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            whole, best, lead = data.tobytes(), [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                raw = whole[a:b].decode()
                if not names or not letter.search(raw):
                    best.append(UNKNOWN)
                    lead.append(0.0)
                    continue
                own = plain_words(raw)
                pieces = [own[k : k + PIECE_BYTES] for k in range(0, max(1, len(own)), PIECE_BYTES)]
                sizes = [sum(map(len, map(coder, pieces))) for coder in coders]
                first = min(range(len(sizes)), key=sizes.__getitem__)
                second = min([x for k, x in enumerate(sizes) if k != first], default=2 * sizes[first])
                best.append(names[first])
                lead.append((second - sizes[first]) / second)
            lead = np.array(lead)
            known = np.array([x != UNKNOWN for x in best], dtype=bool)
            return [pa.array(best, pa.string()), pa.array(np.minimum(1.0, 10 * lead)), pa.array(~known | (lead < margin))]

        return step

    return with_text_columns(docs, text, "lang_pred string, score double, lang_rejected boolean", start)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = MARGIN) -> DataFrame:
    """Documents whose language is told with some margin, with the columns they came with."""
    return rows_where(docs, text, lambda d, t: identify_language(d, dictionaries, t, margin), "not lang_rejected")
