"""Find near-duplicate vectors with hierarchical navigable small-world graphs.

The vectors of a label are dealt to shards, each with a graph of its own. The vectors of every
shard search the graphs of all shards of their label. A search whose beam is full of links is
widened, and so are all searches of a shard whose recall on audited queries is too low. Links
are verified in double precision and united to components.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.llm.tables import small_side
from idsift.operators.components import connected_components
from idsift.session import saved

SHARD_VECTORS = 8192
#: Neighbours of a vector in a layer, and the beam of a first search.
DEGREE, BEAM = 16, 48
#: Queries searched together, links audited per shard, and the share of them that must be found.
TOGETHER, AUDITED, RECALL = 512, 256, 0.98


def _first_of_equal(ids: np.ndarray) -> np.ndarray:
    """Marks in each row the first of equal numbers."""
    order = np.argsort(ids, axis=1, kind="stable")
    ranked = np.take_along_axis(ids, order, 1)
    first = np.ones(ids.shape, bool)
    np.put_along_axis(first, order[:, 1:], ranked[:, 1:] != ranked[:, :-1], 1)
    return first


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, seeds: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points found for each query, all queries stepping together.

    ``graph`` holds different neighbour numbers per point, -1 where there is none. Returns numbers and
    cosines, best first; -1 and -inf where fewer were found.
    """
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True  # -1 is no point
    ids = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    fresh = seeds
    while True:
        new = ~seen[rows[:, None], fresh]
        seen[rows[:, None], fresh] = True
        close = np.where(new, np.einsum("qmd,qd->qm", points[fresh], queries), -np.inf).astype(np.float32)
        ids, near, done = (np.concatenate(x, axis=1) for x in ((ids, fresh), (near, close), (done, ~new)))
        if ids.shape[1] > beam:
            best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            ids, near, done = (np.take_along_axis(x, best, 1) for x in (ids, near, done))
        waiting = np.where(done, -np.inf, near)
        at = waiting.argmax(1)
        open_ = waiting[rows, at] > -np.inf
        if not open_.any():
            break
        done[rows, at] = True
        fresh = np.where(open_[:, None], graph[ids[rows, at]], -1)
    order = np.argsort(-near, axis=1)
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    return np.where(near > -np.inf, ids, -1), near


def _choose(points: np.ndarray, ids: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Pick neighbours in different directions first, then the nearest of the others."""
    between = np.einsum("qid,qjd->qij", points[ids], points[ids])
    kept = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        nearest = np.where(kept, between[:, i], -np.inf).max(1)
        kept[:, i] = (ids[:, i] >= 0) & (near[:, i] > nearest) & (kept.sum(1) < degree // 2)
    rank = np.where(ids >= 0, near, -np.inf) + np.where(kept, 4, 0)
    best = np.argsort(-rank, axis=1)[:, :degree]
    return np.where(np.take_along_axis(rank, best, 1) > -np.inf, np.take_along_axis(ids, best, 1), -1)


def build_graphs(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top down: the points in the layer, and each point's neighbours among them.

    Points are in random order, so each layer is the first part of the one below it.
    """
    sizes = [len(points)]
    while sizes[-1] > 4 * degree:
        sizes.append(sizes[-1] // degree + 1)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        graph = np.full((len(points), 2 * degree), -1)
        start, count = 0, 2 * degree
        while start < size:
            new = np.arange(start, min(start + count, size))
            own = np.einsum("id,jd->ij", points[new], points[new])
            own[np.arange(len(new)), np.arange(len(new))] = -np.inf
            take = min(len(new), beam)
            ids = np.argsort(-own, axis=1)[:, :take]
            near, ids = np.take_along_axis(own, ids, 1), new[ids]
            if start:
                found = _descend(points, [*layers, graph], points[new], beam)
                ids, near = np.concatenate([ids, found[0]], 1), np.concatenate([near, found[1]], 1)
                # The layer above may lead to new points, which are listed already, or to the point itself.
                near = np.where(_first_of_equal(ids) & (ids != new[:, None]), near, -np.inf)
            order = np.argsort(-near, axis=1)[:, :beam]
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            ids = np.where(near > -np.inf, ids, -1)
            graph[new, :degree] = _choose(points, ids, near, degree)[:, :degree] if ids.shape[1] >= degree else np.pad(
                _choose(points, ids, near, degree), ((0, 0), (0, degree - ids.shape[1])), constant_values=-1
            )
            _link_back(points, graph, new, degree)
            start, count = start + len(new), min(start + len(new), TOGETHER)
        layers.append(graph[:, :])
    return layers


def _link_back(points: np.ndarray, graph: np.ndarray, new: np.ndarray, degree: int) -> None:
    """Enter new points with their neighbours, which keep the best of old and new."""
    to = graph[new, :degree].ravel()
    source = np.repeat(new, degree)[to >= 0]
    to = to[to >= 0]
    near = np.einsum("id,id->i", points[source], points[to])
    order = np.lexsort((-near, to))
    to, source = to[order], source[order]
    targets, first = np.unique(to, return_index=True)
    place = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
    coming = np.full((len(targets), 2 * degree), -1)
    fits = place < 2 * degree
    coming[np.searchsorted(targets, to[fits]), place[fits]] = source[fits]
    coming[(coming[:, :, None] == graph[targets][:, None, :]).any(2)] = -1
    both = np.concatenate([graph[targets], coming], 1)
    near = np.where(both >= 0, np.einsum("tnd,td->tn", points[both], points[targets]), -np.inf)
    order = np.argsort(-near, axis=1)
    graph[targets] = _choose(points, np.take_along_axis(both, order, 1), np.take_along_axis(near, order, 1), 2 * degree)


def _descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = np.zeros((len(queries), 1), int)
    for graph in layers[:-1]:
        seeds = beam_search(points, graph, queries, seeds, 4)[0]
    return beam_search(points, layers[-1], queries, seeds, beam)


def linked(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float, beam: int) -> list[np.ndarray]:
    """Numbers of the points at a cosine of ``least`` or more found for each query."""
    out: list[np.ndarray] = [np.zeros(0, int)] * len(queries)
    todo = np.arange(len(queries))
    while len(todo):
        full = []
        together = max(16, TOGETHER * BEAM // beam)
        for start in range(0, len(todo), together):
            some = todo[start : start + together]
            # So wide a beam would reach everything, or take longer than to compare everything.
            if 4 * beam >= len(points) or (beam > BEAM and beam * beam >= len(points)):
                hits = [np.flatnonzero(row >= least - 1e-4) for row in queries[some] @ points.T]
            else:
                ids, near = _descend(points, layers, queries[some], beam)
                hits = [i[n >= least - 1e-4] for i, n in zip(ids, near)]
                full += [q for q, h in zip(some, hits) if len(h) == beam]
            for q, h in zip(some, hits):
                out[q] = h
        todo, beam = np.array(full, int), beam * 4
    return out


def search(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float) -> list[np.ndarray]:
    """Like :func:`linked`, with beams widened until an audit finds enough links.

    The audit makes its own links, so that recall is measured where duplicates are rare: points of
    the graph are turned aside until their cosine is ``least``, and have to lead back to themselves.
    """
    rng = np.random.default_rng(len(points))
    own = rng.choice(len(points), min(AUDITED, len(points)), replace=False)
    aside = rng.normal(size=(len(own), points.shape[1])).astype(np.float32)
    aside -= np.einsum("id,id->i", aside, points[own])[:, None] * points[own]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    audited = least * points[own] + np.float32(np.sqrt(1 - least**2)) * aside
    beam = BEAM
    while 4 * beam < len(points):
        ids, near = _descend(points, layers, audited, beam)
        # A beam full of links is widened in any case.
        if ((ids == own[:, None]).any(1) | (near[:, -1] >= least)).mean() >= RECALL:
            break
        beam *= 2
    return linked(points, layers, queries, least, beam)


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` (numbers, all of one length) and ``label``; other
    columns are ignored. Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (``vec_id =
    component_id``). Vectors that are null, empty, zero or hold nulls, NaN or infinities link
    with nothing, nor do those without a label. Equal vectors are searched once and all counted.
    An empty table gives an empty result.
    """
    sound = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    keyed = vectors.select("vec_id", "embedding", "label", F.when(sound, F.struct(F.xxhash64("label", "embedding").alias("a"), F.hash("embedding", "label").alias("b"))).alias("same"))
    classes = keyed.filter("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    classes = saved(classes, "vector-classes")
    shards = saved(classes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).alias("shards")), "vector-shards")
    dealt = classes.join(small_side(shards), "label").withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))

    def index(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        order = np.random.default_rng(len(nodes)).permutation(len(nodes))
        points = _unit(group.column("embedding").to_pylist())[order]
        graphs = build_graphs(points.astype(np.float32))
        vectors = pickle.dumps((nodes[order], group.column("copies").to_numpy()[order], points))
        made = [pa.array([data], pa.large_binary()).cast(pa.binary()) for data in (vectors, pickle.dumps(graphs))]
        return pa.table([group.column("label").slice(0, 1), group.column("shard").slice(0, 1), *made], ["label", "shard", "vectors", "graphs"])

    kind = vectors.schema["label"].dataType.simpleString()
    dealt = dealt.select("label", "shard", "node", "copies", "embedding")
    made = saved(dealt.groupBy("label", "shard").applyInArrow(index, f"label {kind}, shard long, vectors binary, graphs binary"), "vector-graphs")

    def compare(group: pa.Table) -> pa.Table:
        nodes, copies, points = pickle.loads(group.column("vectors")[0].as_py())
        graphs = pickle.loads(group.column("graphs")[0].as_py())
        alone = not group.column("asking")[0].is_valid
        asking, asking_copies, queries = (nodes, copies, points) if alone else pickle.loads(group.column("asking")[0].as_py())
        everyone = nodes if alone else np.concatenate([nodes, asking])
        root = np.arange(len(everyone))
        offset = len(everyone) - len(asking)
        pairs = np.zeros((len(asking), len(nodes)), bool)  # one byte a pair of vectors of two shards
        for q, ids in enumerate(search(points.astype(np.float32), graphs, queries.astype(np.float32), least)):
            ids = ids[points[ids] @ queries[q] >= least]
            pairs[q, ids] = True
            roots = np.unique(np.append(root[ids], root[q + offset]))
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
        if alone:  # a pair counts for both, whoever found it
            pairs |= pairs.T
            np.fill_diagonal(pairs, False)
        links = np.array([copies[found].sum() for found in pairs], np.int64)
        if not alone:
            links = np.concatenate([np.array([asking_copies[found].sum() for found in pairs.T], np.int64), links])
        some = links > 0
        return pa.table({"node": everyone[some], "root": everyone[root[some]], "links": links[some]})

    asking = made.select(F.col("label").alias("_label"), F.col("shard").alias("other"), F.col("vectors").alias("asking"))
    tasks = made.select("*", F.col("shard").alias("other"), F.lit(None).cast("binary").alias("asking")).unionByName(
        made.join(asking, (F.col("label") == F.col("_label")) & (F.col("other") < F.col("shard"))).drop("_label")
    )
    found = saved(tasks.groupBy("label", "shard", "other").applyInArrow(compare, "node long, root long, links long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    told = (
        classes.select("same", "node", "copies")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    )
    return (
        keyed.join(told, "same", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
