import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from millrace.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus

# Synthetic URLs, mostly edge cases.
URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://",
        "http://net",
        "http://net/",
        "x://a.net?/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/1",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ),
    *(
        "http://example.com/de",
        "http://a.b.example.com/de/#x",
        "http://example.com:80/de/",
    ),
    *(
        "http://É.ORG/fr/é ?u=http://a.net/",
        "a/b://.net/\r\nWARC-Type: x",
        "http://a.net./",
    ),
    "http://" + "a." * 50_000 + "net/" + "p" * 50_000,
]


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def sample_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(0)
    item_text = generate_text(rng, 30)
    long_text = generate_text(rng, 6_000)
    license_names = "MIT-License mit\nlicense; the Apache  LICENSE, general public license émit license"
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        f"{item_text.upper()} x {item_text[:120]}",
        license_names,
        "la " * 40,
    ]
    benchmark_items = [
        (9, item_text),
        (10, item_text),
        (11, None),
        (12, "..."),
        (13, "two words"),
        (2, "la " * 12),
    ]
    payloads = [None, "", "é" * 500, "x" * 999, "\r\n\r\n" + long_text]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(7 * n - 20, text) for n, text in enumerate(texts)],
        labels=[
            (7 * n - 20, [0, 1, None][n % 3], [1, 0, 0, None][n % 4]) for n in range(20)
        ],
        benchmark=benchmark_items,
        pages=[(n - 3, url, payloads[n % len(payloads)]) for n, url in enumerate(URLS)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(f"{request.param}_corpus")
