"""A small document table with awkward rows. All of it is made up for the tests."""

ODD_SCHEMA = "doc_id long, text string, lang string, n_words string, part string, kept string"

LONG = " ".join(f"w{i % 977}x" for i in range(60_000))

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "plain words here",
    "plain words here",
    "Ünïcode wörds, 日本語のテキスト and 😀 emoji’s",
    "two  spaces   three\n\n  newlines   mixed \x1c \x85end ",
    "it's we'll don't I'D 'tis <|endoftext|> <|endoftext|>",
    "aaaa" * 500,
    "x",
    "1234567890" * 30 + " 3.14 ... !!! ??? \x00 nul",
    LONG,
]


def odd_documents(spark):
    rows = [(i * 3, t, None, "x", None, "y") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[4], (None, "no id", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, ODD_SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
