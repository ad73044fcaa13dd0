"""Small made-up tables with odd rows for the tests."""

from pyspark.sql import functions as F

# Names that the operators use inside; input may have columns called so too.
CLASHING = ["group", "node", "size", "words", "lines", "later", "score", "kept", "ids", "start", "digest", "chunks", "place"]


def documents(spark, texts):
    """Documents 0, 1, ... with the given texts and columns of clashing names."""
    rows = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return rows.withColumns({name: F.lit("x") for name in CLASHING})


def prose(words, start=0):
    """Made-up prose without repeated three-word windows, 12 words to a line."""
    letters = str.maketrans("0123456789", "abcdefghij")
    made = [f"w{(start + i) * 7919 % 100003}".translate(letters) for i in range(words)]
    return "\n".join(" ".join(made[i : i + 12]) for i in range(0, words, 12))


ODD_TEXTS = [None, "", " \t\n ", "a", "a b", "é ü 中文 😀 \u0000 x", "word " * 3, "x" * 5000, "\n\n\n", "<|endoftext|> a"]
