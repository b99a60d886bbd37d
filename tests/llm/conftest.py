"""A local session for the tests of this folder, and made-up odd documents."""

import os
import random
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from charloom.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="charloom-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="charloom-tests-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, one word, repeats, other scripts, very long."""
    rng = random.Random(4)
    vocabulary = ["the", "of", "Über", "naïve", "sun", "日本", "ét", "x-ray", "42", "it's", "\U0001f600", "Tree", "a", "river,"]
    make = lambda n: " ".join(rng.choice(vocabulary) + str(rng.randrange(50)) * (rng.random() < 0.5) for _ in range(n))
    long = make(60_000)
    shared = make(70)
    base = make(300).split(" ")
    near = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in (5, 90, 200)]
    return [None, "", "   \n\t ", "word", "word", "A b", "a B", make(4), make(9), long, long[:-3] + "end",
            shared, make(40) + " " + shared + "\n" + make(30), shared + " " + shared, " ".join(base), *near,
            "same same same " * 60, "same same same " * 60, "tab\tand\x0bcontrol\x1cchars\x00here nbsp em", make(120), make(55)]


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i * 3, t, None if i % 4 else "en", f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
