"""Small document tables, all made up for the tests, with odd rows in them."""

SCHEMA = "doc_id long, text string, n_words string, kept string, id string, row string"
LINE = "This line is shared by many documents."
BODY = " ".join(f"word{i} thing{i * 7 % 50}" for i in range(60))

TEXTS = [
    None, "", " \n\t ", "one", f"{LINE}\nalpha", f"{LINE.upper()}\nbeta\n", f"  {LINE}  \ngamma", BODY, BODY, BODY.replace("word30", "other"),
    "x " * 300, "a" * 450, f"intro {BODY} outro é ñ", "mail a.b@c.example.org, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (650) 555-0100.",
    "double  spaces   and \n \n lines </s>[INST] <~/s>", "🙂 emoji <|endoftext|> 中文 text",
]


def documents(spark):
    rows = [(i, t, "7", None, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9], (None, BODY[:200], None, None, None, None)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
