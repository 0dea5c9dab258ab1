"""Brute-force reference implementations, independent of the library under test."""

import hashlib
import math
from collections import Counter

import numpy as np

from tests.support.compare import group_rows


def normalize_or_none(values, dimension):
    if values is None or len(values) != dimension:
        return None
    if not all(
        value is not None and math.isfinite(value) for value in values
    ) or not any(values):
        return None
    return np.array(values) / math.hypot(*values)


def bigram_counts(text):
    counts, lowered = [0.0] * 64, text[:500].lower()
    for bigram in zip(lowered, lowered[1:]):
        hash_value = int(hashlib.md5("".join(bigram).encode()).hexdigest()[:8], 16)
        counts[hash_value % 64] += 1 if hash_value < 2**31 else -1
    return counts


def embed_text(text):
    return None if text is None else normalize_or_none(bigram_counts(text), 64)


def extract_authored_text(post):
    body = post.split("\n\n", 1)[1] if "\n\n" in post else ""
    lines, trimmed_lines = body.split("\n"), body.strip().split("\n")
    separator_indices = [
        i for i, line in enumerate(trimmed_lines) if set(line.strip()) <= {"-"}
    ]
    if any(separator_indices):
        lines = trimmed_lines[: separator_indices[-1]]
    quote_markers = ("writes in", "writes:", "wrote:", "says:", "said:")
    return "\n".join(
        line
        for line in lines
        if not line.startswith((">", "|", "In article", "Quoted from"))
        and not any(marker in line for marker in quote_markers)
    )


def mean_of(summary):
    return np.array(summary["linear_sum"]) / summary["n"]


def radius_of(summary):
    variance = summary["squared_sum"] / summary["n"] - np.sum(mean_of(summary) ** 2)
    return math.sqrt(max(variance, 0))


def singleton_summary(seq, vector):
    return {
        "cf_id": seq,
        "n": 1,
        "linear_sum": vector,
        "squared_sum": np.dot(vector, vector),
    }


def added(summaries):
    return {
        "cf_id": summaries[0]["cf_id"],
        "n": sum(summary["n"] for summary in summaries),
        "linear_sum": np.sum([summary["linear_sum"] for summary in summaries], axis=0),
        "squared_sum": sum(summary["squared_sum"] for summary in summaries),
    }


class SerialModel:
    def __init__(self, summaries=(), threshold=0.7, tie=0.0):
        self.summaries = sorted(summaries, key=lambda summary: summary["cf_id"])
        self.means = np.array([mean_of(summary) for summary in self.summaries])
        self.threshold, self.tie = threshold, tie

    def distances(self, vector):
        return np.linalg.norm(self.means - vector, axis=1)

    def nearest(self, vector):
        distances = self.distances(vector)
        return int(np.argmax(distances <= distances.min() + self.tie))

    def cf_id(self, vector):
        return self.summaries[self.nearest(vector)]["cf_id"]

    def absorb(self, summary):
        if self.summaries:
            nearest_index = self.nearest(mean_of(summary))
            merged = added([self.summaries[nearest_index], summary])
            if radius_of(merged) <= self.threshold:
                self.summaries[nearest_index], self.means[nearest_index] = (
                    merged,
                    mean_of(merged),
                )
                return
        self.summaries.append(summary)
        self.means = np.array([*self.means, mean_of(summary)])

    def fit(self, arrivals, seq_col="seq"):
        for row in sorted(arrivals, key=lambda row: row[seq_col]):
            self.absorb(singleton_summary(row[seq_col], np.array(row["vector"])))
        return self


class ClusterRegistry:
    """Track (cluster ID, members) pairs in storage order, and emission counts per cluster."""

    def __init__(self, saved_entries=(), assignments=None):
        saved_entries = sorted(saved_entries, key=lambda entry: entry["stored_order"])
        self.sets = [
            (entry["cluster_id"], set(entry["members"])) for entry in saved_entries
        ]
        self.updates = Counter(
            {entry["cluster_id"]: entry["updates"] for entry in saved_entries}
        )
        self.carried = assignments or {}

    def step(self, step, clusters):
        """Assign IDs to {label: uuids} in iteration order. New IDs are (step, label) pairs."""
        results, assignments = [], {}
        for label, uuids in clusters.items():
            members = set(uuids)
            subsets = [entry for entry in self.sets if entry[1] <= members]
            best_match = min(
                subsets,
                key=lambda entry: entry[1] != members,
                default=((step, label), None),
            )
            cluster_id = best_match[0]
            if best_match[1] != members:
                self.sets = [
                    *(entry for entry in self.sets if entry is not best_match),
                    (cluster_id, members),
                ]
            emitted = any(self.carried.get(uuid) != cluster_id for uuid in uuids)
            self.updates[cluster_id] += emitted
            assignments.update(dict.fromkeys(uuids, cluster_id))
            record = {
                "label": label,
                "uuids": uuids,
                "id": cluster_id,
                "emitted": emitted,
            }
            results.append(
                {**record, "step": step, "updates": self.updates[cluster_id]}
            )
        self.carried = assignments
        return results


def assign_documents(model, vectors):
    """Group {uuid: vector} by nearest cluster into {cf_id: uuids}, preserving document order."""
    clusters = {}
    for uuid, vector in vectors.items():
        clusters.setdefault(model.cf_id(vector), []).append(uuid)
    return clusters


def replay(arrivals, step_col="seq", tie=0.0):
    """Return emissions for one key's ordered arrivals, reassigning all documents after each step."""
    model, registry, vectors, emissions = (
        SerialModel(tie=tie),
        ClusterRegistry(),
        {},
        [],
    )
    for step, rows in group_rows(arrivals, step_col).items():
        model.fit(rows)
        vectors.update({row["uuid"]: row["vector"] for row in rows})
        emissions += [
            row
            for row in registry.step(step, assign_documents(model, vectors))
            if row["emitted"]
        ]
    return [
        {**row, "first_uuid": row["uuids"][0], "n_documents": len(row["uuids"])}
        for row in emissions
    ]


def expected_member_rows(messages):
    """Replay decoded messages per channel and yield one row per member of each cluster update."""
    embedded = [{**row, "vector": embed_text(row["text"])} for row in messages]
    valid_rows = [row for row in embedded if row["vector"] is not None]
    for channel, rows in group_rows(valid_rows, "channel").items():
        for update in replay(rows, tie=1e-9):
            versions = group_rows(
                [row for row in rows if row["seq"] <= update["step"]], "uuid"
            )
            record = {
                "channel": channel,
                "seq": update["step"],
                "updates": update["updates"],
            }
            for uuid in update["uuids"]:
                first = versions[uuid][0]
                latest = versions[uuid][-1]
                yield {
                    **record,
                    "uuid": uuid,
                    "first_seq": first["seq"],
                    "text": latest["text"],
                }


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unresolved_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unresolved_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
