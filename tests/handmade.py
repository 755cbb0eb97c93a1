"""Small input tables that cover many edge cases. All data is synthetic."""

import math
from datetime import UTC, datetime
from itertools import cycle, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tonemill.sources.inputs import SCHEMAS

TEXTS = [
    None,
    "",
    "   ",
    "!!!",
    "good day",
    "good day",
    "bad bad bad day, I can't wait :( http://a.example/x-y?z=1",
    "@pim LOVES running!!! #ThisIsMyDay #FAIL #x#Y",
    "[[User:Al|x|y]] said: 10:30pm <3 8) ;-p (: ):",
    "Jo's's DON'T they'd've 's won't\tI'm\r\nain't\b",
    "sooooo happy\xa0@a\u2003b \U0001f600\U0001f600\U0001f600 café ٣٤ ½ \u212aelvin",
    "#Straße #ÉTÉ İSTANBUL ΟΔΟΣ end.\nNext\n\n\n",
    "<unk> <pad> null <url> and/or ...5, a , b &amp;",
    "skies dying news generalizations ponies hopping",
    "unheard words only",
    " ".join(["good", "day", "rain", "not", "bad"] * 30),
    "love",
]
TIMES = [
    "Mon Apr 01 09:05:00 UTC 2024",
    "Sun Apr 01 23:59:59 UTC 2024",
    "Tue Apr 02 00:00:00 UTC 2024",
    "Thu Feb 29 12:30:00 UTC 2024",
    "Wed Dec 31 23:30:00 UTC 1969",
    "Wed Feb 29 12:30:00 UTC 2023",
    "Mon Apr 01 24:00:00 UTC 2024",
    "Mon Apr 01 09:05:60 UTC 2024",
    "Mon Apr 1 09:05:00 UTC 2024",
    "mon apr 01 09:05:00 UTC 2024",
    "Mon Apr 01 09:05:00 UTC 2024\n",
    "",
    None,
]
POLARITIES = [0, 4, 0, 4, 2, 4, 0, None, 1, 5, -1, 8, 3, 4]
WORDS = "good bad day run love not i can wait happy rain sky <user> <url> <number> <unk> <pad> null Good".split()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}
_NOON = datetime(2024, 4, 1, 12, tzinfo=UTC)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the input table ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def edge_case_rows() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "posts": _posts(120, TEXTS),
        "test_posts": _posts(
            40, [*TEXTS, "only the held out posts say sunshine", "sunshine"]
        ),
        "post_lines": _post_lines(),
        "word_vectors": _word_vectors(rng),
        "vector_lines": _vector_lines(rng),
        "model_weights": _model_weights(rng),
        "train_runs": _train_runs(),
        "score_log": _score_log(rng),
    }


def _posts(num_rows: int, texts: list) -> list[tuple]:
    query_terms = ["none", "None", None, "none "]
    users = ["bot", "ann", "bot", None, "ANN"]
    columns = [POLARITIES, [1, 1, None], TIMES, query_terms, users, texts]
    return list(zip(range(3 * num_rows, 0, -3), *map(cycle, columns)))


def _post_lines() -> list[tuple]:
    texts = [
        (text or "").replace('"', '""').encode("latin-1", "replace") for text in TEXTS
    ]
    valid = [
        b'"%d","%d","x","none","ann","%s"' % (4 * (n % 2), n, text)
        for n, text in zip(range(60), cycle(texts))
    ]
    edge_cases = [
        b"4,-007,,NULL, ann ,plain \\ text",
        b'"0","","","""","a,b","caf\xe9 \\"',
        b",,,,,",
        b"2,1,a,b,c,neutral",
        b"-1,9223372036854775807,a,b,c,\x00\x85",
    ]
    # Intentionally malformed records.
    malformed = [
        b"",
        b" \t",
        b'"4","1","a","b","c","cut off',
        b'"4","1","a","b","c","un"doubled"',
        b'4,1,a,b,c,stray"quote',
        b"4,1,a,b,c",
        b"4,1,a,b,c,d,",
        b'"4","1","a","b","c","d"\n',
        b"polarity,id,date,query,user,text",
        b"+4,1,a,b,c,d",
        b"4.0,1,a,b,c,d",
        b" 4,1,a,b,c,d",
        b"2147483648,1,a,b,c,d",
        b"4,9223372036854775808,a,b,c,d",
    ]
    files = cycle(["train.csv", "train.csv", "more.csv", "train.csv", "test.csv"])
    return [
        (2 * n, file, record)
        for n, (file, record) in enumerate(zip(files, valid + edge_cases + malformed))
    ]


def _word_vectors(rng: np.random.Generator) -> list[tuple]:
    def random_vector(dim: int = 200) -> list[float]:
        return rng.normal(0, 0.4, dim).round(2).tolist()

    valid = [
        (word, random_vector())
        for word in [*WORDS, "sunshin", "good", "good", "\xa0", "day "]
    ]
    invalid = [
        (None, random_vector()),
        ("", random_vector()),
        ("good", None),
        ("bad", []),
        ("day", random_vector(199)),
        ("run", random_vector(201)),
        ("love", [*random_vector(199), None]),
        ("word", [math.nan, *random_vector(199)]),
        ("onli", [math.inf, *random_vector(199)]),
        ("not", [-math.inf, *random_vector(199)]),
    ]
    return [(5 * n, *row) for n, row in enumerate(valid + invalid)][::-1]


def _vector_lines(rng: np.random.Generator) -> list[tuple]:
    def vector_text(dim: int = 200) -> str:
        return " ".join(f"{value:.2f}" for value in rng.normal(0, 0.4, dim))

    valid = [
        f"{word} {vector_text()}"
        for word in [*WORDS[:12], "good", "new", '"', "null", "\xa0", "\x0b", "12"]
    ]
    valid += [f" \tday\t{vector_text(195)}  +1 .5 5. 1E-2\t-2.5e+1 "]
    # Intentionally malformed lines.
    bad_values = [
        "NaN",
        "Infinity",
        "1e999",
        "0,25",
        "1f",
        "0x1p3",
        "1e",
        ".",
        "-",
        "1.2.3",
        "1-2",
        "٣",
        "1\r",
    ]
    malformed = [
        "",
        " \t ",
        "bad",
        f"bad {vector_text(199)}",
        f"bad {vector_text(201)}",
    ]
    malformed += [f"good {vector_text(199)} {value}" for value in bad_values]
    lines = valid[:9] + malformed[:9] + valid[9:] + malformed[9:]
    return [(3 * n, line) for n, line in enumerate(lines)][::-1]


def _model_weights(rng: np.random.Generator) -> list[tuple]:
    units = [
        ("mlp", layer_no, unit_no, None, fan_in)
        for layer_no, (fan_in, num_units) in enumerate(pairwise([200, 6, 3, 1]), 1)
        for unit_no in range(num_units)
    ]
    units += [
        ("cnn", 1, 0, 3, 600),
        ("cnn", 1, 1, 1, 200),
        ("cnn", 1, 2, None, 2000),
        ("cnn", 1, 3, 2, 400),
    ]
    units += [("cnn", 2, 0, None, 4)]
    return [
        (
            unit_id,
            *unit,
            rng.normal(0, 2 / math.sqrt(fan_in), fan_in).tolist(),
            rng.normal(0, 0.2),
        )
        for unit_id, (*unit, fan_in) in enumerate(units)
    ][::-1]


def _train_runs() -> list[tuple]:
    model_configs = [
        ("mlp", 200, [128, 32], "tanh", None, None, None, None),
        ("cnn", 200, None, None, [1, 2, 3, 5, 10], 8, 12_000_002, True),
        ("cnn", 200, None, None, [1, 2], 8, None, None),
        ("cnn", 200, None, None, [1, 2], 8, None, True),
        ("cnn", 200, None, None, [], 8, 10, False),
        ("cnn", 200, None, None, [1, None], 8, 10, False),
        ("mlp", 200, [], "relu", None, None, None, None),
        ("mlp", 200, [8, None], "relu", None, None, None, None),
        ("mlp", 200, [100_000, 100_000], "relu", None, None, None, None),
        ("tree", 200, [4], None, [1], 1, 1, False),
    ]
    return [
        (run_id, *config, 3, 1e-3, 1e-4, 0.1, _NOON)
        for run_id, config in enumerate(model_configs, 1)
    ]


def _score_log(rng: np.random.Generator) -> list[tuple]:
    edge_cases = [
        (1, 0.0),
        (0, 1.0),
        (1, 0.5),
        (1, 1e-300),
        (None, 0.3),
        (-1, 0.3),
        (1, None),
        (0, math.nan),
        (1, 1.5),
    ]
    base_scores = [(int(rng.integers(2)), rng.random()) for _ in range(14)] + edge_cases
    groups = [
        (run, epoch, split)
        for run in (1, 2, 99)
        for epoch in (1, 3)
        for split in ("train", "val")
    ]
    scores = [
        (*group, n // 5, n, *score)
        for group in groups
        for n, score in enumerate(base_scores[group[1] :])
    ]
    scores += [
        (1, 2, "test", 0, 1, 0, 0.9),
        (1, 4, "test", 0, 1, 1, 0.9),
        (1, 1, "Val", 0, 1, 1, 0.9),
    ]
    scores += [
        (3, 1, "val", 0, 1, 0, 0.1),
        (3, 2, "val", 0, 1, None, None),
        (3, 1, "train", 0, 1, 1, 1.0),
    ]
    log_rows = [(score_id, *score, _NOON) for score_id, score in enumerate(scores)]
    return log_rows + log_rows[::7] + [log_rows[0]] * 100
