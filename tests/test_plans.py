"""Physical plans: pushdown, pruning, bounded top-k and no Python where none is needed."""

from idsift.jobs import tables
from idsift.operators import graph, properties
from idsift.operators.forest import fit_forest_nodes
from idsift.operators.model import training_sample
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_pushes_the_type_filter_and_reads_two_columns(spark):
    plan = _plan(graph.count_neighbours(tables.edges(spark, data_dir("sf0.001")), "login"))
    assert "PushedFilters: [IsNotNull(id_type), EqualTo(id_type,login)]" in plan
    assert "ReadSchema: struct<id:string,id_type:string>" in plan
    assert "partial_count" in plan
    assert "Python" not in plan


def test_jvm_feature_engine_has_no_python(spark):
    edges = tables.edges(spark, data_dir("sf0.001"))
    counts = graph.count_neighbours(edges, "login")
    from idsift.functions.identifiers import clear_id
    from idsift.functions.spelling import with_spelling_features

    df = with_spelling_features(counts.withColumn("c", clear_id("id", "id_type")), "c", engine="jvm")
    assert "Python" not in _plan(df)
    batch = properties.properties_from_neighbours(counts)
    assert "ArrowEvalPython" in _plan(batch)


def test_forest_pool_is_a_bounded_top_k(spark):
    props = properties.id_properties(tables.edges(spark, data_dir("sf0.001")), "login")
    plan = _plan(fit_forest_nodes(training_sample(props, 0.5), trees=10))
    assert "TakeOrderedAndProject(limit=2560" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    grouped = _plan(fit_forest_nodes(training_sample(props, 0.5), trees=10, group_col="id_type", group_values=["login"]))
    assert "TakeOrderedAndProject(limit=2560" in grouped
