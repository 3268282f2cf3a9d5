"""Generate labelled training samples for the randomness model from an unlabelled corpus.

Negative samples are corpus words, plus synthetic identifiers built from those words and from common code terms.
Positive (random) samples are hash digests, encoded in the alphabets typically used for keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    shiftrightunsigned,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from shoalmark.llm.texts import sanitize_utf8

MAX_EXCERPTS = 4_000
EXCERPT_CHARS = 200

# Words that commonly appear in identifiers, paths and settings.
CODE_WORDS = """
    abstract access account add address api application array async auth base batch bin buffer build cache callback
    check class client column com config connection content context controller count create current data database
    default delete description directory docs document element environment error event example exception factory field
    file filter find format function get github handler header html http image index input instance interface internal
    item java json key length lib list load local logger main manager map max message method model module name network
    node null number object options output package page parameter parse password path pointer process project property
    provider public python query read remove request resource response result row runtime secret server service session
    set settings share size source src static status string system table test text thread time token type update url
    user usr util value version view window with worker write xml
""".split()


def _format_identifiers(words: Column, digits: Column) -> list[Column]:
    """Build identifiers from the words and digits in each common naming style."""
    lower = transform(words, F.lower)
    capitalised = transform(words, initcap)
    return [
        *(array_join(lower, separator) for separator in ("", "_", "-", "/")),
        array_join(capitalised, ""),
        upper(array_join(words, "_")),
        concat(get(capitalised, 0), right(digits, lit(2)), get(capitalised, 1)),
        concat(get(lower, 1), right(digits, lit(1)), lit("/"), get(lower, 2)),
        concat_ws(
            "-",
            get(lower, 2),
            right(digits, lit(4)),
            substring(digits, 2, 2),
            get(lower, 0),
        ),
        concat_ws(
            "_",
            get(lower, 0),
            right(digits, lit(4)),
            substring(digits, 4, 2),
            get(lower, 1),
        ),
        concat_ws(
            "/",
            get(lower, 1),
            right(digits, lit(4)),
            substring(digits, 6, 2),
            get(lower, 2),
        ),
    ]


def _keys(digest: Column) -> list[Column]:
    """Encode a digest as synthetic keys: Base64, URL-safe Base64, and upper- and lowercase alphanumeric and hex."""
    base64 = left(F.base64(digest), lit(64))
    upper_alnum = regexp_replace(F.base64(digest), "[^A-Z0-9]", "")
    hexadecimal = F.hex(digest)
    return [
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper_alnum,
        F.lower(upper_alnum),
        F.lower(left(hexadecimal, lit(40))),
        right(hexadecimal, lit(20)),
    ]


def build_labelled_samples(
    docs: DataFrame, text_col: str = "text", max_excerpts: int = MAX_EXCERPTS
) -> DataFrame:
    """Build (``sample``, ``is_random``) rows from up to ``max_excerpts`` distinct texts, using one excerpt per text.

    Texts and excerpt offsets are selected by hash, so the samples do not depend on partitioning.
    """
    texts = docs.select(sanitize_utf8(text_col).alias("text")).withColumn(
        "lot", shiftrightunsigned(xxhash64("text"), 1)
    )
    sampled = texts.filter(
        F.col("lot") / 2.0**63 < 2 * max_excerpts / max(docs.count(), 1)
    )
    start = 1 + F.col("lot") % greatest(length("text") - EXCERPT_CHARS, lit(1))
    excerpts = sampled.select(
        "lot", substring("text", start.cast("int"), EXCERPT_CHARS).alias("excerpt")
    )
    excerpts = excerpts.distinct().orderBy("lot").limit(max_excerpts).repartition("lot")

    # Match only whole lowercase or capitalised words, to exclude any secrets in the excerpt.
    words = regexp_extract_all(
        "excerpt", lit(r"(?<!\S)[A-Za-z][a-z]+(?=[.,]?(?!\S))"), 0
    )
    word_indices = [pmod(F.hash("lot", lit(i)), len(CODE_WORDS)) for i in range(3)]
    code_words = array(
        *(get(split(lit(" ".join(CODE_WORDS)), " "), index) for index in word_indices)
    )
    excerpts = excerpts.withColumns(
        {
            "words": words,
            "code_words": code_words,
            "number": F.col("lot").cast("string"),
        }
    )

    digits = F.col("number")
    identifiers = [
        *_format_identifiers(F.slice("words", 1, 3), digits),
        *_format_identifiers(F.col("code_words"), digits),
        digits,
    ]
    samples_by_label = {
        False: concat("words", array(*identifiers)),
        True: array(*_keys(unhex(sha2(digits, 512)))),
    }
    sample_map = create_map(
        *(
            col
            for is_random, samples in samples_by_label.items()
            for col in (lit(is_random), samples)
        )
    )
    return excerpts.select(explode(sample_map).alias("is_random", "samples")).select(
        explode("samples").alias("sample"), "is_random"
    )
