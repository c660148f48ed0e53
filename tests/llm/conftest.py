import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Documents made up for the tests: empty, NULL, very long, tied and repeated texts, and clashing column names."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, base), (2, base), (3, base.replace("word30", "other")), (4, " ".join(f"far{i}" for i in range(70))),
        (5, ""), (6, None), (7, " \n\t "), (8, "one"), (9, "One"), (10, "ab " * 30_000), (None, base), (None, None),
        (11, "shared line of the site\n" + " ".join(f"eleven{i}" for i in range(80))), (11, base),
        (12, "it's <|endoftext|> \u3000 é.\n\n x\r\n12 "), (13, "x" * 50_000),
    ]
    return spark.createDataFrame([(i, t, "en", "s", 0, "n") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, id int, component string")
