"""A small corpus of edge-case rows. All texts, addresses, numbers and pages are synthetic test data."""

import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from outskirts.llm.corpus import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}
_SYLLABLES = "an er in on th re st ou ly ble tion é ñ ß".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random synthetic words that rarely repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def replace_words(words: list[str], *positions: int, mark: str = "x") -> list[str]:
    """Return a copy of `words` with the word at each given position replaced by `mark` followed by its index."""
    return [
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(words)
    ]


BENCHMARK_ITEM_WORDS = generate_words(1, 24)
BASE_WORDS = generate_words(2, 120)

TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two three four",
    "One  two\nthree\tfour ",
    "É é \u00a0 \u2003x \u0085 😀😀 İstanbul ΟΔΟΣ e\u0301 \ufeffa 中文字 \x00 \x1c\x1d",
    "it's don't we're  \n\n <|endoftext|>\n\n<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>  \u00a0 b\u00a0  c  ",
    "a a a a",
    "a b c a b c d\nsame\n \nsame\nsame \n\nsame\r\n#*$%&|<>!",
    "😀 a.b@c.de_f@g.hi, x@y x@y. 1.2.3.4.5.6.7.8 256.1.1.1 000000000000000000001.02.3.255 9.9.9",
    "\ufeff4111 1111 1111 1111\ufeff 4111-1111-1111-1112, 41111111111111111111111 "
    "+1 (555) 010-0199 +12 +4111111111111111",
    "order 10.0.0.1 +49 30 12345678.9.1.1 30569309025904@example.com +378282246310005",
    "GNU General\nPublic-License; the MIT License, Apache  License 2.0, CC BY cc by-NC, summit license, mit licensed",
    " ".join(BASE_WORDS),
    " ".join(BASE_WORDS),
    "\n".join(BASE_WORDS).replace("an", "AN"),
    " ".join(replace_words(BASE_WORDS, 10, 40, 70)),
    " ".join(replace_words(BASE_WORDS, 10, 40, 70, 20, 50, 80)),
    " ".join(replace_words(BASE_WORDS, 5, 15, 25, 35, 45, 55, mark="y")),
    " ".join(
        [
            *generate_words(3, 250),
            *BENCHMARK_ITEM_WORDS,
            *generate_words(4, 9),
            *BENCHMARK_ITEM_WORDS[:10],
        ]
    ),
    ", ".join(BENCHMARK_ITEM_WORDS[3:14]).replace("er", "ER"),
    " ".join(BENCHMARK_ITEM_WORDS[:9]),
    "what short item is it",
    " ".join(generate_words(5, 30_000)),
    " ".join(replace_words(generate_words(5, 30_000), *range(0, 30_000, 100))),
    "7" * 20_000 + " " + "ab" * 5_000,
    *(" ".join(generate_words(100 + index, 60 + index)) for index in range(20)),
    *(
        "!! ".join(generate_words(200 + index, 60 + index)).upper()
        for index in range(10)
    ),
]

PAGES = [
    None,
    "",
    "<article><h1>Title</h1><p>Fish &amp; chips\n\t&#233;&#x1F600;<br>here<p>Next</article><footer>Foot</footer>",
    "<article><h1>Title</h1><p>Fish &amp; chips\n\t&#233;&#x1F600;<br>here<p>Next</article><footer>Foot</footer>",
    "<nav>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n</nav>",
    "<article>"
    + "".join(f"<p>{word}</p>" for word in generate_words(6, 20_000))
    + "</article>",
    None,
]


def _generate_vectors() -> list:
    rng = random.Random(0)
    valid_vectors = [
        [rng.gauss(3, 0.1 * axis) for axis in range(11)] for _ in range(60)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 3,
        *([0.0] * 10 + [value] for value in (None, nan, inf, -inf)),
    ]
    return [*invalid_vectors, *valid_vectors, *valid_vectors[:1] * 30, [-0.0] * 11]


def odd_corpus() -> dict[str, list[tuple]]:
    """Return the edge-case rows for each table. Ids are unsorted and include negative values and values beyond 32 bits."""
    ids = [(index * 37 % 101 - 20) * 2**33 + index for index in range(len(TEXTS))]
    urls = [None, "http://example.org/é a\r\nb"]
    return {
        "documents": [
            (i, text, [None, "en"][i % 2], None, None) for i, text in zip(ids, TEXTS)
        ],
        "labels": [
            (i, None if text is None else int("!!" not in text), None)
            for i, text in zip(ids, TEXTS)
        ]
        + [(7, 0, 0)],
        "benchmark": [
            (9, " ".join(BENCHMARK_ITEM_WORDS)),
            (10, " ".join(BENCHMARK_ITEM_WORDS[2:13])),
            (11, "Short item!"),
            (12, "?"),
            (13, None),
        ]
        + [(14, "one"), (9, " ".join(BENCHMARK_ITEM_WORDS))],
        "pages": [
            (5 - index, urls[index % 2], page) for index, page in enumerate(PAGES)
        ],
        "embeddings": [
            ((40 - index) * 2**33, vector)
            for index, vector in enumerate(_generate_vectors())
        ],
    }


def write_corpus(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each corpus table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl_schema in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[type_name]
                for column, type_name in map(str.split, ddl_schema.split(","))
            }
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a corpus table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
