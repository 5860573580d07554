"""Small versions of the standard tables in which nearly every row is an edge case.

All chat turns, ratings and corrupted payloads are synthetic test data.
"""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.building import make_arrow_table, at, body, payload

NAN, INFINITY = float("nan"), float("inf")
NAMES = [
    "orders",
    "items",
    "stock",
    "Orders",
    "rates_old",
    "rates",
    "\uff5eend",
    "\U0001f600",
]

TEXTS = [
    "",
    " \u2003\n",
    "select * from lake.orders join items on orders.id",
    "select * from lake.orders join items on orders.id",
    "stock feeds rates; rates feeds stock",
    "Passage: {context} $1 %s \\n\nPassage: items",
    "zero\u200bwidth \ufeffmark\x1fsplit\u00a0here\x85Orders",
    "rates_old rates_older érates",
    " ".join(f"w{n % 37}" for n in range(620)),
    " ".join(f"v{n}" for n in range(100)),
]

BODIES = [
    None,
    "",
    "null",
    '[{"messages": [{"content": "in an array"}]}]',
    body("trailing") + " junk",
    body("twice") + body("twice"),
    body("closes the array") + "]",
    "{'messages': [{'content': 'single quotes'}]}",
    '{"Messages": [{"content": "wrong case"}]}',
    '{"messages": {"content": "an object"}}',
    '{"messages": "[{\\"content\\": \\"a string\\"}]"}',
    '{"messages": []}',
    '{"messages": [null]}',
    '{"messages": ["{\\"content\\": \\"a quoted object\\"}"]}',
    '{"messages": [7, [], {"role": 5, "content": "orders \\u00e9\\n"}], "x": 1, "x": 2}',
    body("earlier", None),
    body(12),
    body(["a list"]),
    body(""),
    body(" \t"),
    " \n" + body("Who reads  ORDERS ?") + "\n",
    body("who reads orders ?"),
    body("who reads orders ?"),
    body("Passage: {context} stock"),
    body("É " * 1001),
    body("items " * 1000),
]

REPLIES = [
    None,
    '{"content": "cut',
    '{"content": "extra"} x',
    '["content"]',
    '{"error": {"code": "busy"}}',
    '{"content": 5, "finish_reason": "stop"}',
    '{"content": "", "finish_reason": 3, "usage": [1]}',
    '{"content": "made up", "usage": {"prompt_tokens": "7", "completion_tokens": 2.0}}',
    '{"content": "stock rates", "usage": {"prompt_tokens": -3, "completion_tokens": 1e2}}',
    json.dumps(
        {
            "content": "select items\nfeeds select",
            "finish_reason": "length",
            "usage": {"prompt_tokens": 2**40, "completion_tokens": 9},
        }
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all tables in random row order, adding duplicates to those subject to redelivery."""
    rng = random.Random(seed)
    for name, rows in {
        **_make_codebase_tables(rng),
        **_make_search_tables(rng),
        **_make_traffic_tables(rng),
    }.items():
        if name in _REDELIVERED_TABLES:
            rows = rows + rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


_REDELIVERED_TABLES = {
    "notebook_exports",
    "chunk_feed",
    "chat_requests",
    "serving_log",
    "served_passages",
    "trace_spans",
    "review_feedback",
    "conversations",
}


def _make_codebase_tables(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    dir_names = [*NAMES, "archive", "Archive", "_hidden", "a file:b"]
    entries = [(f"file:/ws/{name}/", f"{name}/", 0) for name in dir_names]
    entries += [("/ws/orders/", "orders/", 0), ("file:/ws/notes.txt", "notes.txt", 9)]
    malformed = [
        None,
        "QQ",
        "QQ==QQ==",
        "====",
        "/w==",
        "7aCA",
        "wK8=",
        '"QUJD\nREVG"',
        "QR==",
    ]
    contents = [*map(payload, TEXTS * 2), *malformed]
    paths = [
        f"/ws/{name}/tables/{name}" for name in [*dir_names[:-2], "a b", "unlisted"]
    ]
    exports = [
        (n, pick(paths), at(pick([-9, -9, 0, 5])), None, c)
        for n, c in enumerate(contents)
    ]

    def make_chunk(row_no: int) -> tuple:
        name = pick(NAMES)
        chunk_no = pick([1, 1, 2, 5000])
        return (
            row_no,
            pick([3, 4]),
            name,
            f"/{pick('ab')}/{name}",
            chunk_no,
            pick(TEXTS),
        )

    initial_chunks = {row_no: make_chunk(row_no) for row_no in range(-2, 32)}
    change_types = ["insert", "update", "update", "delete", "Delete"]
    # Commit timestamps are not monotonic in version, and some changes restore the initial row.
    feed = [
        (
            *pick([initial_chunks[key], make_chunk(key), make_chunk(key)]),
            pick(change_types),
            version,
            commit_ts,
        )
        for version, commit_ts in zip(
            [-1, 0, 2, 3, 7, 2**40], map(at, [-30, 20, 0, 0, 45, 40])
        )
        for key in {5, *rng.sample(range(32), 7)}
    ]
    return {
        "workspace_entries": entries,
        "notebook_exports": exports,
        "code_chunks": list(initial_chunks.values())[:-4],
        "chunk_feed": feed,
        "documents": list(enumerate([None, *TEXTS, None])),
    }


def _make_search_tables(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    valid = np.random.default_rng(rng.randrange(99)).normal(size=(12, 64)).tolist()
    invalid = [
        None,
        [],
        *([bad, *valid[0][1:]] for bad in (None, NAN, INFINITY, -INFINITY)),
    ]
    vectors = [
        *valid,
        *valid[:3],
        [0.0] * 64,
        valid[1][:17],
        [40 * x for x in valid[2]],
        *invalid,
    ]
    columns = [
        None,
        [],
        ["File_Name", None],
        ["chunk_text", "file_no", "file_no", "row_no"],
    ]

    def pick_embedder() -> str:
        return pick(["dense-v2"] * 5 + ["dense-v1"])

    calls = [
        (n, at(pick([-60, 0, 20, 42, 99])), pick([None, *TEXTS]), pick(columns))
        + (pick([None, -1, 0, 1, 3, 2**31 - 1]), pick_embedder(), vector)
        for n, vector in enumerate(vectors)
    ]
    paths = [
        None,
        [],
        [None],
        ["/a/orders", "/a/orders", None],
        ["/b/items", "/a/stock", "/gone"],
    ]
    return {
        "chunk_vectors": [
            (n, pick_embedder(), v, at(-n)) for n, v in enumerate(vectors * 2)
        ],
        "search_calls": calls,
        "eval_questions": [
            (n, text, pick(paths), pick([None, *TEXTS]))
            for n, text in enumerate(TEXTS * 2)
        ],
        "conversations": [
            (
                n % 9,
                pick([None, 1, 4]),
                pick([None, "user", "assistant"]),
                pick([None, *TEXTS[:5]]),
            )
            for n in range(20)
        ],
    }


def _make_traffic_tables(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    minutes = [
        pick([-3000, -61, -31, -1, 0, 0, 29.5, 59.5, 60, 90.001, 1500])
        for _ in range(60)
    ]
    requests = [
        (n, pick([None, 1, 2]), pick([None, 1, 1, 2]), at(minutes[n]), text)
        for n, text in enumerate(BODIES * 2)
    ]
    serving_log = [
        (
            n,
            None,
            at(minutes[n]),
            at(minutes[n] + pick([-2, 1, 10, 10.001, 70, 70.001])),
        )
        + (pick([None, 0, 1, 2]), pick([None, 200, 200, 200, 500]))
        + (pick([None, NAN, -INFINITY, 0.0, 5.5, 5.5, 80.0, 1e4]), pick(REPLIES))
        for n in range(4, 60)
    ]
    served_passages = [
        (
            n,
            rank,
            pick([5, 5, 99, *range(12)]),
            pick([None, "/a/orders", "/b/items", "/é"]),
        )
        + (pick([None, NAN, INFINITY, -0.2, 0.3, 0.3, 0.5]), at(minutes[n]))
        for n in range(2, 56)
        for rank in rng.sample([0, 1, 2, 3, 9], pick([0, 1, 3]))
    ]

    def make_passage_ratings() -> list | None:
        ratings = [(pick([None, 1, 2, 3]), pick([None, True, False])) for _ in range(4)]
        return pick([None, [None], ratings, ratings, ratings])

    feedback = [
        (
            n,
            pick([20, 20, 777, *range(14, 30)]),
            pick(range(4)),
            at(pick([-5, 0, 0, 7])),
        )
        + (
            pick([None, True, False]),
            pick([None, "", "\u3000", f"see note {n}"]),
            make_passage_ratings(),
        )
        for n in range(70)
    ]
    return {
        "chat_requests": requests,
        "serving_log": serving_log,
        "served_passages": served_passages,
        "review_feedback": feedback,
        "trace_spans": _make_spans(rng),
    }


def _make_spans(rng: random.Random) -> list:
    """Build spans with a deep chain, a wide tree, two roots, cycles, and missing or cross-trace parents."""
    pick = rng.choice
    links = [(n, 1, n - 1 or None) for n in range(1, 20)] + [
        (n, 2, 20) for n in range(21, 33)
    ]
    links += [
        (20, 2, None),
        (40, 3, None),
        (41, 3, None),
        (42, 3, 41),
        (43, 3, 1),
        (44, 3, 999),
    ]
    links += [(50, 4, 51), (51, 4, 50), (52, 4, 51), (53, 4, 53)]
    failures = [None, {"kind": None}, {"kind": "timeout"}]
    spans = [
        (
            *link,
            pick([None, 1, 1, 2]),
            pick(["chain", "retry", "Retry", "a/b", ""]),
            at(start),
        )
        + (
            pick(
                [None, at(start - 1), at(start), *(at(start + n) for n in (1, 2, 5, 9))]
            ),
        )
        + (pick([None, "OK", "ERROR", "ERROR"]), pick(failures))
        for link, start in zip(links, rng.choices(range(-4, 4), k=len(links)))
    ]
    return [*spans, (60, 5, None, 1, "chain", at(0), at(1), "OK", None)]
