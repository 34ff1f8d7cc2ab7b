"""Language-model scores of documents from a small causal self-attention model.

The model reads subword ids.  At every position one attention layer looks back
over a window of earlier ids.  The next id's probability mixes two shares, by a
learned gate: the id's output class, from what the layer has seen, and copying,
from the attention that earlier places with the same id get.  The class is drawn
in two steps, group and member; frequent ids are classes of their own, the others
share classes in which they keep their own share of the counts.  The
probabilities of all ids sum to 1 at every place, the end of the text included,
and a text's score is the sum of its ids' logarithms.  Long texts are scored in
overlapping windows: each token once, with at least OVERLAP tokens before it
where the text has them.

The model is fitted with NumPy on all training documents, in at most ROUNDS
rounds: tasks start from the same weights, each learns from its own texts, and
the executors average the results.  The number of tasks grows with the text, not
with the cluster.  Beside it stands a smoothed unigram model over words, whose
counts cover all training documents, too.

Null and empty texts consist of the end token alone.  Repeated rows are scored
alike.  Without training documents the model keeps its random first weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.subwords import encoder, limit_batches, slices
from pulseframe.storage import new_run_dir, write_and_reload

# Steps of a task in a round, at least; little text is read several times for them.
STEPS = 500
BATCH = 128
WIDTH = 16
GROUPS = 32
MEMBERS = 32
# Ids with a class of their own; the others share what is left of the GROUPS * MEMBERS classes.
OWN_CLASS = 960
STRIDE = 32
OVERLAP = 16
ROUNDS = 4
# Characters that a task learns from in one round: about four a token.
ROUND_CHARS = 6_000_000
# Slices of the weights that are averaged apart from each other.
WEIGHT_PARTS = 32
# Word counts sent to every task (12 bytes each); rarer words are joined.
FREQUENT_WORDS = 300_000

# A place sees the ids up to and including the one just before the token it predicts.
CAUSAL = (np.arange(OVERLAP + STRIDE)[None, :] <= np.arange(OVERLAP, OVERLAP + STRIDE)[:, None]).astype(np.float32)
# With this bound, exponentials need no maximum taken off first.
HIGHEST = np.float32(60)


def _flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[-1])


def _exp(logits: np.ndarray) -> np.ndarray:
    """Exponentials, in place; logits beyond HIGHEST, which training hardly ever reaches, count as HIGHEST."""
    if logits.size and logits.max() > HIGHEST:
        np.minimum(logits, HIGHEST, out=logits)
    return np.exp(logits, out=logits)


class Windows:
    """Overlapping windows over joined texts, each of which ends with the end token; `bounds` are the texts' bounds."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, end_id: int, vocabulary: int) -> None:
        each = -(-np.diff(bounds) // STRIDE)
        self.begins, self.ends = np.repeat(bounds[:-1], each), np.repeat(bounds[1:], each)
        self.starts = self.begins + STRIDE * (np.arange(len(self.begins)) - np.repeat(np.cumsum(each) - each, each))
        self.end_id = end_id
        self.ids = np.concatenate([np.full(OVERLAP + 1, end_id), ids, np.full(STRIDE, end_id)]).astype(np.uint16 if vocabulary <= 1 << 16 else np.int32)

    def cut(self, which: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Preceding ids, which of them belong to the text, the ids to predict, and which of these exist.

        The id before a text's first one is an end token.
        """
        starts = self.starts[which]
        places = np.arange(OVERLAP + STRIDE) - (self.begins[which] - starts + OVERLAP)[:, None]
        before = self.ids[starts[:, None] + np.arange(OVERLAP + STRIDE)]
        before[places <= 0] = self.end_id
        wanted = self.ids[starts[:, None] + np.arange(OVERLAP + 1, OVERLAP + 1 + STRIDE)]
        return before, places >= 0, wanted, np.arange(STRIDE) < (self.ends[which] - starts)[:, None]


class AttentionModel:
    """One causal attention layer over subword ids, with a class-based output and copying."""

    def __init__(self, vocabulary: int, counts: np.ndarray, end_id: int, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        self.end_id = end_id
        classes = GROUPS * MEMBERS
        order = np.argsort(-counts, kind="stable")
        smooth = counts + 0.05
        self.kind = np.zeros(vocabulary, np.int64)
        self.kind[order[:OWN_CLASS]] = np.arange(min(OWN_CLASS, vocabulary))
        # The others are spread over the remaining classes in order of frequency, by equal shares of the counts.
        rest = order[OWN_CLASS:]
        if len(rest):
            share = np.cumsum(smooth[rest])
            self.kind[rest] = OWN_CLASS + np.minimum((share / share[-1] * (classes - OWN_CLASS)).astype(int), classes - OWN_CLASS - 1)
        within = np.bincount(self.kind, smooth, classes)
        self.inside = (smooth / within[self.kind]).astype(np.float32)
        # Neighbours in frequency go to different groups.
        by_group = within.reshape(MEMBERS, GROUPS).T
        self.group, self.member = (self.kind % GROUPS).astype(np.uint8), self.kind // GROUPS

        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * WIDTH ** -0.5).astype(np.float32)

        def log_shares(n: np.ndarray) -> np.ndarray:
            return np.log(n / n.sum(-1, keepdims=True) + 1e-9).astype(np.float32)

        self.weights = {"ids": draw(vocabulary, WIDTH), "places": draw(OVERLAP + STRIDE, WIDTH) * np.float32(0.1),
                        "query": draw(WIDTH, WIDTH) * np.float32(WIDTH ** -0.5), "keys": draw(WIDTH, 3 * WIDTH),
                        "own": draw(WIDTH, 2 * WIDTH), "seen": draw(WIDTH, 2 * WIDTH),
                        "groups": draw(2 * WIDTH, GROUPS) * np.float32(0.3), "group_bias": log_shares(by_group.sum(1)),
                        "members": draw(GROUPS, 2 * WIDTH, MEMBERS) * np.float32(0.3), "member_bias": log_shares(by_group + 1e-9),
                        "gate": np.zeros(2 * WIDTH, np.float32), "gate_bias": np.full(1, -2, np.float32)}

    def forward(self, before: np.ndarray, valid: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Probability `p` of the wanted ids, and what the gradients need; shares stay apart from the sums they are divided by."""
        w, places = self.weights, before.shape[1]
        x = w["ids"].take(before, 0)
        x += w["places"]
        last = x[:, OVERLAP:].reshape(-1, WIDTH)
        # A key also holds the id before its own, so that attention finds what followed the same id earlier.
        mapped = (_flat(x) @ w["keys"]).reshape(*before.shape, 3 * WIDTH)
        k, v = mapped[..., :WIDTH], mapped[..., 2 * WIDTH:]
        k[:, 1:] += mapped[:, :-1, WIDTH:2 * WIDTH]
        q = (last @ w["query"]).reshape(len(x), -1, WIDTH)
        match = _exp(q @ k.transpose(0, 2, 1))
        match *= CAUSAL
        cut = np.flatnonzero(~valid[:, 0])
        match[cut] *= valid[cut, None, :]
        total = _flat(match) @ np.ones(places, np.float32)
        seen = _flat(match @ v)
        seen /= total[:, None]
        hidden = last @ w["own"]
        hidden += seen @ w["seen"]
        np.tanh(hidden, out=hidden)
        same = np.flatnonzero(before[:, None, :] == wanted[:, :, None])
        copied = np.bincount(same // places, match.reshape(-1)[same], len(total)).astype(np.float32) / total
        gate = 1 / (1 + np.exp(-(hidden @ w["gate"] + w["gate_bias"])))

        ids, rows = wanted.reshape(-1), np.arange(wanted.size)
        groups, members = self.group[ids], self.member[ids]
        by_group = _exp(hidden @ w["groups"] + w["group_bias"])
        # Rows in order of their group, so that each group's members take one multiplication.
        order = np.argsort(groups, kind="stable")
        cuts = np.concatenate([[0], np.cumsum(np.bincount(groups, minlength=GROUPS))])
        grouped, by_member = hidden.take(order, 0), np.empty((len(ids), MEMBERS), np.float32)
        for g in range(GROUPS):
            np.matmul(grouped[cuts[g]:cuts[g + 1]], w["members"][g], out=by_member[cuts[g]:cuts[g + 1]])
        by_member += np.repeat(w["member_bias"], np.diff(cuts), 0)
        _exp(by_member)
        group_total, member_total = by_group @ np.ones(GROUPS, np.float32), by_member @ np.ones(MEMBERS, np.float32)
        drawn = np.empty(len(ids), np.float32)
        drawn[order] = by_member[rows, members[order]] / member_total
        drawn *= by_group[rows, groups] / group_total * self.inside[ids]
        p = (1 - gate) * drawn + gate * copied + np.float32(1e-30)
        return dict(p=p, x=x, last=last, q=q, k=k, v=v, match=match, total=total, seen=seen, hidden=hidden, same=same,
                    copied=copied, gate=gate, groups=groups, members=members, by_group=by_group, group_total=group_total,
                    order=order, cuts=cuts, grouped=grouped, by_member=by_member, member_total=member_total)

    def gradients(self, before: np.ndarray, valid: np.ndarray, wanted: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, dict]:
        """Ids that were read, and gradients of the mean loss of the counted ids; those of "ids" are for these ids alone."""
        w, f = self.weights, self.forward(before, valid, wanted)
        hidden, match, order, cuts, total = f["hidden"], f["match"], f["order"], f["cuts"], f["total"]
        weight, rows = (counted / max(counted.sum(), 1)).astype(np.float32).reshape(-1), np.arange(counted.size)
        copying = weight * f["gate"] * f["copied"] / f["p"]
        drawing = weight - copying
        d_group, d_member = f["by_group"], f["by_member"]
        d_group *= (drawing / f["group_total"])[:, None]
        d_group[rows, f["groups"]] -= drawing
        d_member *= (drawing[order] / f["member_total"])[:, None]
        d_member[rows, f["members"][order]] -= drawing[order]
        d_gate = weight * f["gate"] - copying
        ones = np.ones(len(rows), np.float32)
        out = {"groups": hidden.T @ d_group, "group_bias": ones @ d_group, "gate": d_gate @ hidden, "gate_bias": d_gate.sum(keepdims=True),
               "members": np.empty_like(w["members"]), "member_bias": np.empty_like(w["member_bias"])}
        back, grouped_back = np.empty_like(hidden), np.empty_like(hidden)
        for g in range(GROUPS):
            part = slice(cuts[g], cuts[g + 1])
            np.matmul(f["grouped"][part].T, d_member[part], out=out["members"][g])
            np.matmul(ones[part], d_member[part], out=out["member_bias"][g])
            np.matmul(d_member[part], w["members"][g].T, out=grouped_back[part])
        back[order] = grouped_back
        back += d_group @ w["groups"].T
        back += d_gate[:, None] * w["gate"]
        back *= 1 - hidden * hidden

        x, last, seen, places = f["x"], f["last"], f["seen"], before.shape[1]
        d_seen = back @ w["seen"].T
        common = (np.einsum("ij,ij->i", d_seen, seen) - copying) / total
        d_seen /= total[:, None]
        d_seen = d_seen.reshape(f["q"].shape)
        out |= {"own": last.T @ back, "seen": seen.T @ back}
        d_match = d_seen @ f["v"].transpose(0, 2, 1)
        d_match.reshape(-1)[f["same"]] -= (weight * f["gate"] / f["p"] / total)[f["same"] // places]
        d_match -= common.reshape(wanted.shape)[..., None]
        d_match *= match
        d_q = _flat(d_match @ f["k"])
        d_mapped = np.empty((*before.shape, 3 * WIDTH), np.float32)
        np.matmul(d_match.transpose(0, 2, 1), f["q"], out=d_mapped[..., :WIDTH])
        d_mapped[:, :-1, WIDTH:2 * WIDTH] = d_mapped[:, 1:, :WIDTH]
        d_mapped[:, -1, WIDTH:2 * WIDTH] = 0
        np.matmul(match.transpose(0, 2, 1), d_seen, out=d_mapped[..., 2 * WIDTH:])
        d_x = (_flat(d_mapped) @ w["keys"].T).reshape(x.shape)
        d_x[:, OVERLAP:] += (d_q @ w["query"].T + back @ w["own"].T).reshape(f["q"].shape)
        out |= {"places": d_x.sum(0), "query": last.T @ d_q, "keys": _flat(x).T @ _flat(d_mapped)}
        # Gradients of the same id stand together after sorting and are added up.
        by_id = np.argsort(before, axis=None, kind="stable")
        ids = before.reshape(-1)[by_id]
        begins = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        out["ids"] = np.add.reduceat(_flat(d_x).take(by_id, 0), begins, 0)
        return ids[begins], out

    def fit(self, ids: np.ndarray, bounds: np.ndarray, steps: int = STEPS, rate: float = 0.01, seed: int = 12,
            done: float = 0.0, part: float = 1.0) -> None:
        """Adam over the windows of the joined training texts; an id's vector moves only in steps that read it.

        Every token is predicted once; random windows follow until there were `steps` steps.
        The rate falls with the training done: `done` of it before this call, and `part` in it.
        """
        random = np.random.default_rng(seed)
        first = {n: np.zeros_like(w) for n, w in self.weights.items()}
        second = {n: np.zeros_like(w) for n, w in self.weights.items()}
        windows = Windows(ids, bounds, self.end_id, len(self.kind))
        size = len(windows.starts)
        steps = max(steps, -(-size // BATCH))
        turns = np.concatenate([random.permutation(size), random.integers(0, size, steps * BATCH - size)])
        for step, which in enumerate(turns.reshape(steps, BATCH), 1):
            read, grads = self.gradients(*windows.cut(which))
            pace = np.float32(rate * min(1, step / 20) * (1 - 0.9 * (done + part * step / steps)) / (1 - 0.9 ** step))
            level = np.float32(1 / (1 - 0.99 ** step))
            for name, g in grads.items():
                rows = read if name == "ids" else slice(None)
                mean, square = first[name][rows], second[name][rows]
                mean = mean + np.float32(0.1) * (g - mean)
                square = square + np.float32(0.01) * (g * g - square)
                first[name][rows], second[name][rows] = mean, square
                self.weights[name][rows] -= pace * mean / (np.sqrt(square * level) + np.float32(1e-7))

    def token_logs(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log probability of every id; `ids` are the joined texts, each with its end token."""
        windows = Windows(ids, bounds, self.end_id, len(self.kind))
        out = np.zeros(len(ids))
        for at in range(0, len(windows.starts), BATCH):
            part = slice(at, at + BATCH)
            before, valid, wanted, counted = windows.cut(part)
            logs = np.log(self.forward(before, valid, wanted)["p"]).reshape(wanted.shape)
            out[(windows.starts[part, None] + np.arange(STRIDE))[counted]] = logs[counted]
        return out


def word_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of every word (by 64-bit hash) in the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (text.encode("utf-8", "surrogatepass").lower().split() for text in batch.column(0).to_pylist() if text)
            words, n = np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(found)), np.uint64).view(np.int64),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(n, pa.int64())], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode_documents(documents: DataFrame, learned: Column, tokenizer: str, end_id: int, rounds: int,
                     words: np.ndarray, points: np.ndarray) -> DataFrame:
    """Every document's ids with the end token, stored by the round that learns from it (-1: none), and its words' parts.

    `words` are sorted word hashes and `points` what each adds to the unigram
    score; occurrences of other words are listed in column `rare`.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((words, points))
    schema = "turn int, spread long, row long, doc_id long, n_tokens long, known long, base double, rare array<long>, ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, parts = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [t or "" for t in batch.column(3).to_pylist()]
            for a, b in slices(texts, 1_000_000):
                ids, bounds, cuts, flat = encoder(tokenizer).encode_words(texts[a:b])
                at = np.minimum(np.searchsorted(frequent, flat), max(len(frequent) - 1, 0))
                hit = frequent[at] == flat if len(frequent) else np.zeros(len(flat), bool)
                known = np.concatenate([[0], np.cumsum(hit)])[cuts]
                base = np.concatenate([[0], np.cumsum(np.where(hit, parts[at], 0) if len(frequent) else np.zeros(len(flat)))])[cuts]
                texts_at = bounds[cuts]
                ids = np.insert(ids, texts_at[1:], end_id).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b], pa.array(row + np.arange(b - a), pa.int64()), batch.column(2)[a:b],
                     pa.array(np.diff(cuts) + 1, pa.int64()), pa.array(np.diff(known), pa.int64()), pa.array(np.diff(base)),
                     pa.ListArray.from_arrays(pa.array(cuts - known, pa.int32()), pa.array(flat[~hit], pa.int64())),
                     pa.ListArray.from_arrays(pa.array(texts_at + np.arange(len(texts_at)), pa.int32()), pa.array(ids))],
                    names=["turn", "spread", "row", "doc_id", "n_tokens", "known", "base", "rare", "ids"])
                row += b - a

    spread = F.xxhash64("doc_id", "text")
    turn = F.when(learned, F.pmod(spread, F.lit(rounds))).otherwise(-1).cast("int")
    rows = documents.select(turn.alias("turn"), spread.alias("spread"), F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
    path = new_run_dir(spark, "token-ids")
    rows.write.partitionBy("turn").parquet(path)
    return spark.read.schema(schema).parquet(path)  # an empty table has no file that tells its columns


def first_model(encoded: DataFrame, vocabulary: int, end_id: int) -> AttentionModel:
    """The model before its first step, with output classes by the counts of all ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(vocabulary, np.int64)
        for batch in batches:
            n += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(n))
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], names=["id", "n"])

    # One row per id of the vocabulary reaches the driver.
    found = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary)
    counts[found["id"].to_numpy(np.int64)] = found["n"]
    return AttentionModel(vocabulary, counts, end_id)


def weight_rows(model: AttentionModel) -> tuple[np.ndarray, list[str]]:
    """All weights as one matrix with WIDTH columns, the ids' vectors first, and the other weights' names in their order."""
    others = [name for name in model.weights if name != "ids"]
    flat = np.concatenate([model.weights[name].reshape(-1) for name in others])
    return np.concatenate([model.weights["ids"], np.pad(flat, (0, -len(flat) % WIDTH)).reshape(-1, WIDTH)]), others


def set_weight_rows(model: AttentionModel, rows: np.ndarray) -> None:
    """Put the matrix of `weight_rows` back into the model."""
    ids = len(model.kind)
    flat, at = rows[ids:].reshape(-1), 0
    model.weights["ids"] = rows[:ids].astype(np.float32)
    for name in weight_rows(model)[1]:
        old = model.weights[name]
        model.weights[name] = flat[at:at + old.size].reshape(old.shape).astype(np.float32)
        at += old.size


def fit_attention(encoded: DataFrame, vocabulary: int, end_id: int, rounds: int, tasks: int, steps: int = STEPS) -> AttentionModel:
    """Fit the attention model on all documents that a round from 0 on learns from, in `tasks` tasks a round.

    Executors average what tasks learnt, weighted by the tokens they read (an
    id's vector by that id alone), so the driver gets one set of weights a round.
    """
    learned = encoded.where("turn >= 0")
    model = first_model(learned, vocabulary, end_id)
    for turn in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = list(batches)
            if not own:
                return
            texts = pa.Table.from_batches(own).sort_by([("spread", "ascending"), ("row", "ascending")])["ids"].combine_chunks()
            ids, sizes = texts.flatten().to_numpy(), pc.list_value_length(texts).to_numpy()
            attention = deepcopy(shared.value)  # the worker's next task may read it again
            before, _ = weight_rows(attention)
            attention.fit(ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), steps, seed=12 + turn,
                          done=turn / rounds, part=1 / rounds)
            after, _ = weight_rows(attention)
            n = np.full(len(after), len(ids), float)
            n[:vocabulary] = np.bincount(ids, minlength=vocabulary)
            moved = np.column_stack([n, (after - before) * n[:, None]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array([p.tobytes() for p in np.array_split(moved, WEIGHT_PARTS)], pa.binary())],
                names=["part", "moved"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, moved in zip(batch.column(0).to_pylist(), batch.column(1)):
                    sums[part] = sums.get(part, 0) + np.frombuffer(moved.as_buffer()).reshape(-1, WIDTH + 1)
            means = [(s[:, 1:] / np.maximum(s[:, :1], 1)).astype(np.float32).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], names=["part", "moved"])

        found = (learned.where(F.col("turn") == turn).select("spread", "row", "ids")
                 .repartitionById(tasks, F.pmod(F.floor(F.col("spread") / rounds), F.lit(tasks)).cast("int"))
                 .mapInArrow(learn, "part int, moved binary")
                 .repartitionById(min(tasks, WEIGHT_PARTS), F.col("part") % min(tasks, WEIGHT_PARTS))
                 .mapInArrow(average, "part int, moved binary").collect())  # WEIGHT_PARTS rows
        if found:
            moved = np.concatenate([np.frombuffer(r["moved"], np.float32).reshape(-1, WIDTH) for r in sorted(found)])
            set_weight_rows(model, weight_rows(model)[0] + moved)
        shared.destroy()
    return model


def score_documents(documents: DataFrame, training: Column, tokenizer: str, end_id: int = 1, steps: int = STEPS,
                    round_chars: int = ROUND_CHARS) -> DataFrame:
    """Scores of every document under both models, which learn from the documents that `training` selects.

    Columns: doc_id, n_tokens (words and the end), n_known (seen in training),
    train_tokens, base_score (unigram) and score (attention), both log10.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    training = F.coalesce(training, F.lit(False))
    learned = documents.where(training)
    counts = write_and_reload(word_counts(learned), new_run_dir(spark, "word-counts"))
    ends, chars = learned.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    total = sum(r["n"] for r in sizes) + ends
    distinct = sum(r["words"] for r in sizes) + (ends > 0)
    norm = float(total + 0.5 * (distinct + 1))
    least, room = 63, FREQUENT_WORDS
    for r in sorted(sizes, key=lambda r: -r["power"]):
        room -= r["words"]
        if room < 0:
            break
        least = r["power"]
    frequent = counts.where(F.col("n") >= F.lit(2.0 ** least)).orderBy("word").toPandas()  # at most FREQUENT_WORDS rows
    units = max(1, chars // round_chars)
    rounds = min(units, ROUNDS)
    encoded = encode_documents(documents, training, tokenizer, end_id, rounds, frequent["word"].to_numpy(np.int64),
                               np.log10((frequent["n"].to_numpy(float) + 0.5) / norm))
    shared = spark.sparkContext.broadcast(
        fit_attention(encoded, encoder(tokenizer).vocabulary, end_id, rounds, -(-units // rounds), steps))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(), dtype=np.int64)])
            logs = shared.value.token_logs(ids.flatten().to_numpy(), bounds)
            sums = np.add.reduceat(logs, bounds[:-1]) / np.log(10) if len(ids) else logs
            yield batch.drop_columns(["ids"]).append_column("score", pa.array(sums))

    scored = encoded.select("row", "doc_id", "n_tokens", "known", "base", "ids").mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, base double, score double")
    n = F.coalesce("n", F.lit(0))
    rare = (encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("uses"))
            .join(counts.where(F.col("n") < F.lit(2.0 ** least)), "word", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("uses"))).alias("rare_known"),
                                F.sum(F.col("uses") * F.log10((n + 0.5) / norm)).alias("rare_base")))
    end = F.log10(F.lit((ends + 0.5) / norm))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end).alias("base_score"), "score")
