"""Every derived table of the library as a function of (spark, base_dir).

``base_dir`` is a folder holding the input tables as ``<table>.parquet``.  Each
function reads the inputs with fixed schemas, builds the lazily derived model
and returns the requested table with its published column names.  Functions
that must leave tables behind (ingest, combined outputs) write them to a fresh
folder under the session's shared checkpoint folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderweave.operators import chains as ch
from borderweave.operators import graph, ingest, land, layers, outline, reports, topology
from borderweave.operators.chains import PAIR_CHAIN
from borderweave.operators.ingest import is_narrow
from borderweave.operators.labels import PLOT
from borderweave.operators.pieces import PIECE
from borderweave.operators.topology import VOID
from borderweave.plans.model import Model
from borderweave.session import new_run_dir, stored, work_dir
from borderweave.sources.tables import read_inputs, read_table

#: Grid size for pairs of plots: a few times the length of a plot's side.
PLOT_CELL = 200.0


def model(spark: SparkSession, base_dir: str, **kw) -> Model:
    """The derived-table model over the inputs in ``base_dir``; makes sure checkpoints have a folder."""
    work_dir(spark)
    return Model(read_inputs(spark, base_dir), **kw)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- ingest ---------------------------------------------------------------
def village_list_load(spark, base_dir):
    return model(spark, base_dir).listed


def coverage_ingest(spark, base_dir):
    m = model(spark, base_dir)
    run = new_run_dir(spark, "coverage_ingest")
    clean = m.clean_coverage
    ingest.quarantine(clean, "shape_id").write.parquet(f"{run}/quarantine")
    return _write_and_read(ingest.coverage_rows(clean), f"{run}/coverage")


def original_ingest(spark, base_dir):
    m = model(spark, base_dir)
    run = new_run_dir(spark, "original_ingest")
    clean = m.clean_originals
    ingest.quarantine(clean, "boundary_id").write.parquet(f"{run}/quarantine")
    return _write_and_read(ingest.original_rows(clean), f"{run}/originals")


def faces_ingest(spark, base_dir):
    m = model(spark, base_dir)
    run = new_run_dir(spark, "faces_ingest")
    clean = m.stored_faces
    ingest.quarantine(clean, "face_id").write.parquet(f"{run}/quarantine")
    return _write_and_read(ingest.face_rows(clean), f"{run}/faces")


# ---- segments and topology -----------------------------------------------
def coverage_segments(spark, base_dir):
    return model(spark, base_dir).coverage_segments.select("shape_id", "village", "seq", "x1", "y1", "x2", "y2", "len", "m0")


def original_segments(spark, base_dir):
    return model(spark, base_dir).original_segments.select("boundary_id", "village", "seq", "x1", "y1", "x2", "y2", "len", "m0")


def noded_edges(spark, base_dir):
    return model(spark, base_dir).noded_edges


def edge_owners(spark, base_dir):
    return model(spark, base_dir).edge_owners.select(*topology.EDGE, "owner1", "owner2")


def void_edges(spark, base_dir):
    return reports.void_edges(model(spark, base_dir).edge_owners)


def nodes_with_degree(spark, base_dir):
    return model(spark, base_dir).nodes


def triple_points(spark, base_dir):
    return model(spark, base_dir).triple_points


def triple_point_villages(spark, base_dir):
    return model(spark, base_dir).triple_point_villages.drop("owners")


def adjacent_pairs(spark, base_dir):
    return model(spark, base_dir).adjacent_pairs


def village_centroids(spark, base_dir):
    return model(spark, base_dir).centroids


def village_multigraph(spark, base_dir):
    return model(spark, base_dir).multigraph


def village_graph(spark, base_dir):
    return model(spark, base_dir).graph


# ---- feet, pieces, chains ---------------------------------------------------
def perpendicular_base_points(spark, base_dir):
    return model(spark, base_dir).feet.select("node_x", "node_y", "village", "boundary_id", "foot_x", "foot_y", "distance")


def ring_pieces(spark, base_dir):
    return model(spark, base_dir).ring_pieces.select("boundary_id", "village", "from_m", "to_m", "length_m", "kept_m")


def combined_ring_pieces(spark, base_dir):
    m = model(spark, base_dir)
    rows = m.ring_pieces.join(m.listed, "village", "left_semi").select(
        "boundary_id", "village", "from_m", "to_m", "length_m", "kept_m"
    )
    return _write_and_read(rows, f"{new_run_dir(spark, 'combined_ring_pieces')}/combined_split_boundaries")


def village_midline_pieces(spark, base_dir):
    return model(spark, base_dir).village_midline_pieces.select("shape_id", "village", "from_m", "to_m", "length_m", "kept_m")


def midline_chains(spark, base_dir):
    return ch.chain_rows(model(spark, base_dir).chains)


def pair_midlines(spark, base_dir):
    rows = ch.pair_chain_rows(model(spark, base_dir).pair_midlines)
    return _write_and_read(rows, f"{new_run_dir(spark, 'pair_midlines')}/pair_midlines")


def chain_loops(spark, base_dir):
    m = model(spark, base_dir)
    return ch.chain_loops(m.chains, m.adjacent_pairs)


# ---- matching and labels ---------------------------------------------------
def boundary_surveys(spark, base_dir):
    return model(spark, base_dir).boundary_surveys.select("face_id", "village", "survey_no", "kind")


def narrow_faces(spark, base_dir):
    return model(spark, base_dir).narrow_faces.select("face_id", "village", "survey_no")


def midline_samples(spark, base_dir):
    return model(spark, base_dir).samples


def matched_boundary(spark, base_dir):
    return model(spark, base_dir).matched


def narrow_strings(spark, base_dir):
    return model(spark, base_dir).narrow_strings.select(
        *PAIR_CHAIN, "village", "face_id", "survey_no", "lo_m", "hi_m", "length_m"
    )


def projected_narrow_spans(spark, base_dir):
    return model(spark, base_dir).projected_spans


def plot_spans(spark, base_dir):
    return model(spark, base_dir).plot_spans


def side_spans(spark, base_dir):
    return model(spark, base_dir).side_spans


def original_narrow_spans(spark, base_dir):
    return model(spark, base_dir).original_narrow_spans


def original_labels(m: Model) -> DataFrame:
    """Narrow stretches of every original ring plus 'plot' for the rest (narrow widened by tol)."""
    from borderweave.operators.intervals import complement, merge_intervals

    spans = m.original_narrow_spans
    key = ["boundary_id", "village"]
    wide = spans.select(*key, (F.col("m_lo") - m.tol).alias("lo"), (F.col("m_hi") + m.tol).alias("hi"))
    rings = m.original_ring_lengths.select(*key, F.lit(0.0).alias("r_lo"), F.col("ring_len").alias("r_hi"))
    gaps = complement(merge_intervals(wide, key), rings, key)
    plot = gaps.select(*key, F.lit(PLOT).alias("survey_no"), F.col("lo").alias("m_lo"), F.col("hi").alias("m_hi"))
    narrow = spans.select(*key, "survey_no", "m_lo", "m_hi")
    return narrow.unionByName(plot).filter(F.col("m_hi") > F.col("m_lo")).distinct()


def combined_original_labels(spark, base_dir):
    m = model(spark, base_dir)
    rows = original_labels(m).join(m.listed, "village", "left_semi").select("boundary_id", "village", "survey_no", "m_lo", "m_hi")
    return _write_and_read(rows, f"{new_run_dir(spark, 'combined_original_labels')}/combined_labels")


def labelled_midlines(spark, base_dir):
    return model(spark, base_dir).labelled_midlines


def void_labelled_midlines(spark, base_dir):
    return model(spark, base_dir).void_labelled_midlines.drop("village1", "village2")


def label_length_summary(spark, base_dir):
    return model(spark, base_dir).label_length_summary


def span_segments(spark, base_dir):
    from borderweave.operators.labels import span_segments as spans

    m = model(spark, base_dir)
    return spans(m.labelled_midlines, m.pair_chain_segments)


def label_share_by_village(spark, base_dir):
    from borderweave.operators.labels import label_share_by_village as share

    return share(model(spark, base_dir).label_length_summary)


def map_layers(m: Model) -> dict[str, DataFrame]:
    """The results of all three jobs as lines: ``village1, village2, label, line`` for each layer."""
    segs = m.chain_segments.withColumnRenamed("owner1", "village1").withColumnRenamed("owner2", "village2")
    labelled = m.labelled_midlines.select(*PAIR_CHAIN, "label", "m_lo", "m_hi").unionByName(
        m.void_labelled_midlines.select(*PAIR_CHAIN, "label", "m_lo", "m_hi")
    )
    whole = m.pair_midlines.select(*PAIR_CHAIN, F.lit(0.0).alias("m_lo"), F.col("length_m").alias("m_hi"))
    pieces = m.ring_pieces.select(*PIECE).join(layers.joined_lines(m.piece_segments, PIECE, "pseq"), PIECE, "left")
    found = {
        "original_piece": pieces.withColumnRenamed("village", "village1"),
        "midline": layers.clipped_lines(whole, segs, PAIR_CHAIN),
        "labelled": layers.clipped_lines(labelled, segs, PAIR_CHAIN),
        "repaired_midline": layers.joined_points(m.repaired_midline_lines, PAIR_CHAIN),
    }
    for name, lines in found.items():
        for column in ("village2", "label"):
            if column not in lines.columns:
                lines = lines.withColumn(column, F.lit(None).cast("string"))
        found[name] = lines.select("village1", "village2", "label", "line")
    return found


def map_layers_export(spark, base_dir):
    """Write one table of lines for each layer, and return them together."""
    run = new_run_dir(spark, "map-layers")
    out = None
    for name, lines in map_layers(model(spark, base_dir)).items():
        written = _write_and_read(lines, f"{run}/{name}").select(F.lit(name).alias("layer"), "*")
        out = written if out is None else out.unionByName(written)
    return out


# ---- repair -----------------------------------------------------------------
def repair_nodes_on_original(spark, base_dir):
    return model(spark, base_dir).nodes_on_original.select(
        *PAIR_CHAIN, "village", "boundary_id", "x", "y", "foot_x", "foot_y", "distance", "foot_m"
    )


def repair_nodes_on_midline(spark, base_dir):
    return model(spark, base_dir).nodes_on_midline.select(
        *PAIR_CHAIN, "village", "boundary_id", "x", "y", "foot_x", "foot_y", "distance", "foot_m"
    )


def repaired_original_edges(spark, base_dir):
    """Vertex counts of every repaired piece; the pieces themselves are written beside them."""
    m = model(spark, base_dir)
    run = new_run_dir(spark, "repaired_original_edges")
    m.repaired_original_lines.write.parquet(f"{run}/repaired_original_lines")
    return _write_and_read(m.repaired_original_edges, f"{run}/repaired_original")


def repaired_midline_edges(spark, base_dir):
    """Vertex counts of every repaired midline; the midlines themselves are written beside them."""
    m = model(spark, base_dir)
    run = new_run_dir(spark, "repaired_midline_edges")
    m.repaired_midline_lines.write.parquet(f"{run}/repaired_midline_lines")
    return _write_and_read(m.repaired_midline_edges, f"{run}/repaired_midline")


def repaired_original_rings(spark, base_dir):
    """Every valid original ring with the midline nodes inserted, in the form of the input."""
    from borderweave.operators.repair import repaired_rings

    m = model(spark, base_dir)
    names = m.clean_originals.filter("valid").select("boundary_id", "village", "part_no")
    return names.join(repaired_rings(m.nodes_on_original, m.original_segments), "boundary_id").select(
        "boundary_id", "village", "part_no", "ring", "n_inserted"
    )


def pair_label_changes(spark, base_dir, cutoff: str = "2024-06-30 00:00:00"):
    """Stretches of midlines whose label differs between the faces recorded up to ``cutoff`` (UTC) and all faces."""
    from borderweave.operators.intervals import merge_intervals

    new = model(spark, base_dir)
    new_labels = new.labelled_midlines.select(*PAIR_CHAIN, F.col("m_lo").alias("lo2"), F.col("m_hi").alias("hi2"), F.col("label").alias("new_label"))
    old = new.with_faces_until(F.to_timestamp(F.lit(f"{cutoff}+00:00")))
    old_labels = old.labelled_midlines.select(*PAIR_CHAIN, "m_lo", "m_hi", F.col("label").alias("old_label"))
    changed = (
        old_labels.join(new_labels, PAIR_CHAIN)
        .filter(F.col("old_label") != F.col("new_label"))
        .withColumn("lo", F.greatest("m_lo", "lo2"))
        .withColumn("hi", F.least("m_hi", "hi2"))
        .filter("lo < hi")
    )
    key = [*PAIR_CHAIN, "old_label", "new_label"]
    return merge_intervals(changed.select(*key, "lo", "hi"), key).select(
        *PAIR_CHAIN, F.col("lo").alias("m_lo"), F.col("hi").alias("m_hi"), "old_label", "new_label"
    )


def repaired_face_edges(spark, base_dir):
    return model(spark, base_dir).repaired_face_edges


def face_noded_edges(spark, base_dir):
    return model(spark, base_dir).face_noded_edges


def pair_disagreement(spark, base_dir):
    return model(spark, base_dir).pair_disagreement.select(
        *PAIR_CHAIN, "village", "boundary_id", "from_m", "max_dev_m", "mean_dev_m", "length_ratio"
    )


def top_disagreeing_pairs(spark, base_dir, k: int = 100):
    return reports.top_disagreeing_pairs(model(spark, base_dir).pair_disagreement, k)


# ---- reports ------------------------------------------------------------------
def ring_quality_report(spark, base_dir):
    i = read_inputs(spark, base_dir)
    return reports.ring_quality_report(i.coverage, i.originals, i.faces)


def village_list_reconciliation(spark, base_dir):
    m = model(spark, base_dir)
    return reports.village_list_reconciliation(m.listed, m.clean_coverage, m.clean_originals)


def missing_original_boundaries(spark, base_dir):
    m = model(spark, base_dir)
    return reports.missing_original_boundaries(m.clean_coverage, m.clean_originals)


def survey_no_anomalies(spark, base_dir):
    return reports.survey_no_anomalies(ingest.face_records(model(spark, base_dir).inputs.faces))


def face_area_check(spark, base_dir, max_rel: float = 0.05):
    return reports.face_area_check(ingest.clean_faces(model(spark, base_dir).inputs.faces), max_rel)


def multipart_villages(spark, base_dir):
    return reports.multipart_villages(model(spark, base_dir).clean_coverage)


def shared_border_length(spark, base_dir):
    return reports.shared_border_length(model(spark, base_dir).edge_owners)


def pairs_from_edges(spark, base_dir):
    m = model(spark, base_dir)
    return reports.pairs_from_edges(reports.shared_border_length(m.edge_owners), m.adjacent_pairs)


def degree_histogram(spark, base_dir):
    return reports.degree_histogram(model(spark, base_dir).nodes)


def high_degree_nodes(spark, base_dir):
    m = model(spark, base_dir)
    return reports.high_degree_nodes(m.nodes, topology.node_owners(m.edge_owners))


def unlabelled_triple_points(spark, base_dir):
    return reports.unlabelled_triple_points(model(spark, base_dir).triple_point_villages)


def foot_distance_stats(spark, base_dir):
    return reports.foot_distance_stats(model(spark, base_dir).feet)


def village_area_comparison(spark, base_dir):
    m = model(spark, base_dir)
    return reports.village_area_comparison(m.clean_coverage, m.clean_originals)


def village_perimeters(spark, base_dir):
    m = model(spark, base_dir)
    return reports.village_perimeters(m.clean_coverage, m.clean_originals, m.edge_owners)


def narrow_length_by_village(spark, base_dir):
    m = model(spark, base_dir)
    return reports.narrow_length_by_village(m.original_narrow_spans, m.clean_originals)


def late_face_arrivals(spark, base_dir, cutoff: str = "2024-06-30 00:00:00"):
    return reports.late_face_arrivals(ingest.face_records(model(spark, base_dir).inputs.faces), cutoff)


def approx_survey_numbers(spark, base_dir):
    return reports.approx_survey_numbers(ingest.face_records(model(spark, base_dir).inputs.faces))


def approx_chain_length_quantiles(spark, base_dir):
    return reports.approx_chain_length_quantiles(model(spark, base_dir).pair_midlines)


# ---- graphs and outline -------------------------------------------------------
def _village_graph_edges(m: Model) -> tuple[DataFrame, DataFrame]:
    nodes = m.clean_coverage.select(F.col("village").alias("node")).distinct()
    edges = m.void_free(m.adjacent_pairs).select(F.col("village1").alias("src"), F.col("village2").alias("dst"))
    return nodes, edges


def village_components(spark, base_dir):
    m = model(spark, base_dir)
    nodes, edges = _village_graph_edges(m)
    comp = graph.connected_components(nodes, edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(size, "component").select(F.col("node").alias("village"), "component", "size")


def graph_hops(spark, base_dir, source: str | None = None):
    m = model(spark, base_dir)
    nodes, edges = _village_graph_edges(m)
    if source is None:
        source = nodes.agg(F.min("node")).first()[0]
        if source is None:
            return spark.createDataFrame([], "village string, hops int")
    return graph.bfs_hops(edges, source).select(F.col("node").alias("village"), F.col("hops").cast("int"))


def dissolved_outline(spark, base_dir):
    m = model(spark, base_dir)
    rings = outline.outline_rings(outline.trace_rings(outline.void_half_edges(m.directed, m.edge_owners)))
    return rings.select("ring_id", "length_m", "area_sqm", "is_hole", "n_vertices")


def coverage_gaps(spark, base_dir):
    """Bounded areas that no village covers, without the islands in them."""
    m = model(spark, base_dir)
    return outline.gaps(outline.trace_void_borders(outline.void_half_edges(m.directed, m.edge_owners)), m.cell)


# ---- overlaps -----------------------------------------------------------------
def _seg_side(segs: DataFrame, group: str, ring: str, key: str) -> DataFrame:
    return segs.select(F.col(group).alias(key), F.col(ring).alias("ring"), "seq", "x1", "y1", "x2", "y2")


def coverage_overlaps(spark, base_dir):
    """Pairs of coverage parts that share area after noding, however little.

    Candidates are parts whose bounding boxes overlap; the area of each
    candidate's intersection comes from the noded boundary integral.  An empty
    result means the coverage is a valid partition.
    """
    from borderweave.operators.overlay import box_overlap_pairs, intersection_area, ring_boxes

    m = model(spark, base_dir)
    boxes = ring_boxes(m.clean_coverage, "shape_id")
    pairs = box_overlap_pairs(boxes, "shape_id", m.cell)
    segs = m.coverage_segments
    area = intersection_area(
        _seg_side(segs, "shape_id", "shape_id", "ka"), _seg_side(segs, "shape_id", "shape_id", "kb"), pairs, m.tol, m.cell
    )
    names = m.clean_coverage.filter("valid").select("shape_id", "village")
    return (
        area.filter(F.col("area") > 0)
        .join(names.withColumnRenamed("shape_id", "ka").withColumnRenamed("village", "village_a"), "ka")
        .join(names.withColumnRenamed("shape_id", "kb").withColumnRenamed("village", "village_b"), "kb")
        .select(
            F.col("ka").alias("shape_a"), F.col("kb").alias("shape_b"), "village_a", "village_b", F.col("area").alias("overlap_sqm")
        )
    )


def original_overlaps(spark, base_dir):
    """Area that both villages of every adjacent pair claim by their original boundaries."""
    m = model(spark, base_dir)
    return land.original_overlaps(m.original_segments, m.void_free(m.adjacent_pairs), m.cell)


def land_transfer(spark, base_dir):
    """How much land passes from which village to which when midlines replace the original boundaries."""
    m = model(spark, base_dir)
    return land.land_transfer(m.original_segments, m.directed, m.cell)


def plots_crossing_midline(spark, base_dir):
    """Survey plots that the midlines cut or put into another village, with their area on each side."""
    m = model(spark, base_dir)
    return land.crossing_plots(m.stored_faces, m.directed, m.cell)


def double_recorded_plots(spark, base_dir, min_sqm: float = 0.1):
    """Pairs of survey plots from different villages that record the same land."""
    m = model(spark, base_dir)
    return land.double_recorded_plots(m.stored_faces, PLOT_CELL, min_sqm)


# ---- face kinds from geometry -------------------------------------------------
def face_model_features(m: Model) -> DataFrame:
    """Per-face features of the road/stream/plot model, stored once for fitting and scoring."""
    from borderweave.operators.face_model import face_features, face_neighbours

    neighbours = m._by_village(face_neighbours(m.face_segments, m.tol, m.face_cell))
    return m._mat(face_features(m.village_faces, neighbours, m.boundary_surveys), in_place=True)


def narrow_face_model(spark, base_dir, holdout: float = 0.2):
    """Predicted kind of every face without a survey number, from a forest fitted on the numbered faces.

    The forest is fitted on the numbered faces outside a hash-chosen held-out
    share; ``holdout_accuracy`` is its accuracy on that share, repeated on each row.
    """
    from borderweave.operators.face_model import fit_face_model, holdout_accuracy, is_held_out, predict_kinds

    feats = face_model_features(model(spark, base_dir))
    fitted = fit_face_model(feats.filter(~is_held_out(holdout)))
    acc = holdout_accuracy(fitted, feats.filter(is_held_out(holdout)))
    return predict_kinds(fitted, feats.filter(F.col("survey_no").isNull())).select(
        "face_id", "village", "predicted_kind", "confidence", F.lit(acc).alias("holdout_accuracy")
    )


def face_kind_corrections(spark, base_dir, min_confidence: float = 0.9):
    """Faces whose survey number disagrees with the kind that their shape and land cover show."""
    from borderweave.operators.face_model import cover_features, doubtful_kinds

    m = model(spark, base_dir)
    features = cover_features(m.stored_faces, read_table(spark, base_dir, "face_cover"))
    return doubtful_kinds(stored(features), min_confidence)
