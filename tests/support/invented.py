"""Generate a small, fully synthetic test dataset that covers edge cases.

The data is skewed: half of the rows belong to one feed. Vectors are concentrated in a few
dimensions so that documents are often reassigned between clusters.
"""

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from tests.support.brute_force import SerialModel
from tests.support.compare import group_rows
from tests.support.folders import write_rows
from topictide.operators.corpus import TEST_CATEGORIES
from topictide.sources.tables import DIMENSION

START = datetime(2024, 3, 1, 20, tzinfo=timezone.utc)
# Greater than 2^53, to expose precision loss from an accidental cast to double.
FIRST_SEQ = 2**60 + 1

FEEDS = ["big", "big", "big", "Big", "", "små"]
UUIDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "😀",
    "￮",
    "null",
    *(f"doc-{n}" for n in range(90)),
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "x",
    "ab",
    "a\nb\r\nc\n",
    "ÉCOLE école",
    "😀😀 灯舟",
    'say "hi", \\ then\rgo',
    "\\N",
    "#first",
    "e\u0301\u2028\xa0",
    '""',
    "long " * 200,
]
EDGE_CASE_POSTS = [
    None,
    "",
    "no blank line",
    "H\n\n",
    "H\n\n\n\n",
    "H\r\n\r\nbody",
    "H\n\n--\nonly a signature",
    "H\n\n> all\n| quoted",
    "H\n\n \x1fbody\n\xa0---\u2028\nsig\n\n",
    "H\n\nbody\n- -\nnot one",
    "H\n\n  kept \n > indented\nshe said: no\nIn article 5\n",
    "H\n\na\r\n\r\nb\r\n--\r\nc",
    "H\n\na\n--",
    "H\n\na\x85>b\n\x85\nc",
    *EDGE_CASE_TEXTS,
]
EDGE_CASE_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [0.0] * DIMENSION,
    [-0.0] * DIMENSION,
    [1.0] * (DIMENSION + 1),
    *(
        [invalid] + [1.0] * (DIMENSION - 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ),
]
_ALPHABETS = ["abcd", "efgh", "ijkl", "mnop", "qrst"]


def write_synthetic_tables(folder, seed=1):
    rng = random.Random(seed)
    saved_state = _generate_saved_state(rng)
    tables = {
        **saved_state,
        "posts": _generate_posts(rng),
        "documents": _generate_documents(rng),
        "messages": _generate_messages(rng),
        "embedded_docs": _generate_embedded_docs(rng),
        "label_history": _generate_label_history(rng),
        "update_log": _generate_update_log(rng),
        "doc_labels": _generate_doc_labels(rng, saved_state["saved_docs"]),
    }
    for name, rows in tables.items():
        write_rows(f"{folder}/{name}.parquet", name, rng.sample(rows, len(rows)))


def _generate_topic_text(rng, topic=None):
    alphabet = rng.choice(_ALPHABETS) if topic is None else _ALPHABETS[topic]
    return " ".join(
        "".join(rng.choices(alphabet, k=2)) for _ in range(rng.randint(8, 60))
    )


def _generate_text(rng):
    return (
        rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.3 else _generate_topic_text(rng)
    )


def _generate_vector(rng):
    values = np.array(
        [rng.gauss(0, 1 if axis < 5 else 0.02) for axis in range(DIMENSION)]
    )
    return (values / np.linalg.norm(values)).tolist()


def _generate_posts(rng):
    topics = [rng.randrange(len(TEST_CATEGORIES)) for _ in range(150)]
    posts = [
        (
            TEST_CATEGORIES[topic],
            f"From: x\n\n> old\n{_generate_topic_text(rng, topic)}\n--\nsig",
        )
        for topic in topics
    ]
    posts += [
        (category, "H\n\nstray") for category in (None, "SCI.MED", " sci.med", "")
    ]
    splits = [
        rng.choice(["train", "train", "train", "test", "test", None]) for _ in posts
    ]
    posts += [("sci.med", text) for text in EDGE_CASE_POSTS for _ in range(2)]
    splits += ["train", "test"] * len(EDGE_CASE_POSTS)
    return [
        {
            "post_id": FIRST_SEQ + 3 * i,
            "category": category,
            "split_name": split,
            "text": text,
        }
        for i, ((category, text), split) in enumerate(zip(posts, splits))
    ]


def _generate_documents(rng):
    texts = [None, *EDGE_CASE_TEXTS, *(_generate_text(rng) for _ in range(140))]
    return [
        {
            "doc_id": i - 5,
            "text": text,
            "source": rng.choice([None, None, None, "", "web"]),
        }
        for i, text in enumerate(texts)
    ]


def _generate_deliveries(rng, count):
    for i in range(count):
        feed = rng.choice([*FEEDS, "big", "unsaved"])
        yield {
            "seq": FIRST_SEQ + 7 * i,
            "feed": feed,
            "channel": f"{feed}/{rng.random() < 0.2:d}",
            "received_at": START + timedelta(minutes=15 * i),
            "uuid": rng.choice(UUIDS),
            "text": _generate_text(rng),
        }


def _generate_messages(rng):
    messages = []
    for i, row in enumerate(_generate_deliveries(rng, 160)):
        uuid, text = row.pop("uuid"), row.pop("text")
        invalid_attributes = [None, {}, {"text": text}]
        invalid_attributes += [{"uuid": uuid, "TEXT": text}, {"uuid": "", "text": None}]
        message = {
            "message_id": rng.getrandbits(62),
            "publish_time": row["received_at"]
            - timedelta(microseconds=(i - 9) * 10**9 + 1),
            "data": rng.choice(
                [text.encode()] * 4 + [None, b"", b"\xff", b"\xed\xa0\x80"]
            ),
            "attributes": rng.choice(
                [{"uuid": uuid, "text": text, "Z": None}] * 30 + invalid_attributes
            ),
        }
        if i and rng.random() < 0.2:
            original = rng.choice(messages[:5])
            message = {name: original[name] for name in (*message, "feed", "channel")}
        messages.append({**row, **message})
    return messages


def _generate_embedded_docs(rng):
    rows = []
    for i, row in enumerate(_generate_deliveries(rng, 160)):
        scale = rng.choice([1, 3, 1e22, 1e-25])
        row["embedding"] = [value * scale for value in _generate_vector(rng)]
        if i % 16 == 3:
            row["embedding"] = EDGE_CASE_EMBEDDINGS[i // 16]
        elif i and rng.random() < 0.1:
            row = {
                **rng.choice(rows),
                "seq": row["seq"],
                "received_at": row["received_at"],
            }
        rows.append(row)
    return rows


def _fit_summaries(documents, threshold):
    summaries = SerialModel(threshold=threshold).fit(documents, "first_seq").summaries
    return [
        {**summary, "linear_sum": summary["linear_sum"].tolist()}
        for summary in summaries
    ]


def _generate_saved_state(rng):
    feed_sizes = {"big": 80, "Big": 20, "": 12, "små": 2, "no model": 3}
    doc_keys = [
        (feed, uuid) for feed, size in feed_sizes.items() for uuid in UUIDS[:size]
    ]
    duplicate_vector = _generate_vector(rng)
    documents = [
        {
            "first_seq": i,
            "feed": feed,
            "uuid": uuid,
            "text": _generate_text(rng),
            "vector": duplicate_vector if rng.random() < 0.1 else _generate_vector(rng),
        }
        for i, (feed, uuid) in enumerate(rng.sample(doc_keys, len(doc_keys)))
    ]
    features, registry, labels = [], [], []
    for feed, rows in group_rows(documents, "feed").items():
        model = SerialModel(_fit_summaries(rows, 0.75))
        if feed != "no model":
            features += [{**summary, "feed": feed} for summary in model.summaries]
        labeled_rows = [
            {**row, "model_label": model.nearest(row["vector"])} for row in rows
        ]
        labels += labeled_rows
        for cluster in group_rows(labeled_rows, "model_label").values():
            uuids = [row["uuid"] for row in cluster]
            variants = [
                uuids,
                uuids,
                uuids[:1],
                uuids[-2:],
                [*uuids, "unknown"],
                UUIDS[:3],
            ]
            for members in rng.sample(variants, rng.randint(0, 3)):
                registry.append({"feed": feed, "members": sorted(members)})
    features += [
        {**features[0], "cf_id": 900},
        {**features[1], "cf_id": 901, "feed": "idle"},
    ]
    derived_entries = list(registry)
    registry += [{"feed": "big", "members": [uuid, "😀 gone"]} for uuid in UUIDS[9:70]]
    registry.append({"feed": "idle", "members": ["a"]})
    for order, entry in enumerate(rng.sample(registry, len(registry))):
        entry.update(
            cluster_id=f"id-{order}", stored_order=5 * order - 20, updates=order % 4 + 1
        )
    assignments = {
        (row["feed"], uuid): row["cluster_id"]
        for row in derived_entries
        for uuid in row["members"]
    }
    for row in documents:
        assigned_id = assignments.get((row["feed"], row["uuid"]))
        row["cluster_id"] = rng.choice(
            [assigned_id] * 30 + [None, "id-1", "unregistered"]
        )
    labels.append({"first_seq": 999, "feed": "unsaved", "uuid": "a", "model_label": -1})
    return {
        "saved_docs": documents,
        "saved_features": features,
        "saved_registry": registry,
        "model_labels": labels,
        "global_features": _fit_summaries(documents[:60], 0.5),
    }


def _generate_label_history(rng):
    rows = []
    for feed, size, steps in (
        ("big", 24, (1, 2, 5, 9)),
        ("", 5, range(-2, 9)),
        ("once", 1, (4,)),
    ):
        for step_index, step in enumerate(steps):
            cluster_size, label_offset = (4, 2, 4, 8, 1)[step_index % 5], rng.randrange(
                9
            )
            rows += [
                {"feed": feed, "step": step, "uuid": uuid, "first_seq": i // 3}
                | {"model_label": FIRST_SEQ + (label_offset - i // cluster_size) % 30}
                for i, uuid in enumerate(UUIDS[:size])
                if rng.random() < 0.93
            ]
    disjoint_rows = [
        {"feed": "strangers", "step": step, "uuid": str(step)} for step in (1, 2)
    ]
    return rows + [{**row, "first_seq": 0, "model_label": 0} for row in disjoint_rows]


def _generate_update_log(rng):
    rows_by_key = {}
    for step in range(220):
        feed = rng.choice(FEEDS)
        for _ in range(rng.choice([1, 1, 2])):
            cluster_index = rng.choice([0] * 9 + [1, 2, 3, 4, 5, step])
            candidates = (
                UUIDS[:6]
                if cluster_index < 3
                else UUIDS[cluster_index % 90 : cluster_index % 90 + 3]
            )
            uuids = {*candidates[:1], *rng.sample(candidates, rng.randint(0, 2))}
            delay_minutes = rng.choice([0, 0, 0, 1, 2000])
            rows_by_key[feed, cluster_index, step] = {
                "cluster_id": f"{feed}:{cluster_index}",
                "feed": feed,
                "step": FIRST_SEQ + step,
                "emitted_at": START + timedelta(minutes=30 * step + delay_minutes),
                "updates": rng.randint(1, 3),
                "documents": [
                    {"uuid": uuid, "text": rng.choice(["", "t", "t", "T "])}
                    for uuid in rng.sample(sorted(uuids), len(uuids))
                ],
            }
    log = list(rows_by_key.values())
    return log + rng.sample(log, 10) + [log[7]] * 100


def _generate_doc_labels(rng, documents):
    labels = [
        {"feed": "big", "uuid": "unknown", "category": "stray", "split_name": "train"}
    ]
    for row in rng.choices(documents, k=200):
        true_category = "east" if row["vector"][0] > 0 else "west"
        category = rng.choice([true_category] * 12 + [None, "East"])
        labels.append(
            {**row, "category": category, "split_name": rng.choice(["train", "test"])}
        )
    return labels
