"""Near-duplicate embeddings by hashing them into E8 lattice cells and verifying the cosine.

A large group of copies never turns into its pairs. Equal vectors are searched once, and near copies
that share a cell are gathered into bundles. Only bundles are paired, and a pair yields link counts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from curbrate.llm.components import label_components, contract_edges_locally
from curbrate.llm.joins import salted_join, bitmap_prefilter
from curbrate.llm.lattice import SKETCH_BITS, LatticeHash
from curbrate.llm.vector_bundles import LINK_COUNTS_SCHEMA, BUCKETS_SCHEMA, Bundler
from curbrate.operators.skew import rows_per_task
from curbrate.session import session_settings, get_shuffle_partitions
from curbrate.workspace import materialize, scaffolding

# By how many standard deviations sketches must differ too much before their pair is dismissed.
_SKETCH_SIGMAS = 5
# Bounds this near the threshold may be wrong by rounding, so the cosines themselves decide.
_TOLERANCE = 1e-7
# Lets rows that were dealt out by lane be joined by lane and cell where they are.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# How many of a task's worth of bundles are hashed beforehand, to find the crowded lanes.
_SAMPLES_PER_TASK = 100


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    hashing: LatticeHash = LatticeHash(),
    bundle_size: int = 1024,
) -> DataFrame:
    """Link the `embeddings` (`vec_id`, `embedding`) with a cosine of at least `threshold`.

    Returns for every row `vec_id`, `n_links` (the other rows linked to it directly), `component_id`
    (the smallest id that it reaches) and `kept` (whether that is its own). Every link holds in
    double precision. `hashing` alone decides how rarely one is missed, whatever the number of
    rows. `bundle_size` is about the most vectors that a task compares with each other at once.

    Vectors that are null, empty or zero, or have a null or non-finite component, link with nothing,
    and vectors of different lengths not with each other. Repeated rows are each returned, linked to
    one another. A row without an id links like any other; `component_id` is null only if no row of
    the group has one. Other columns are ignored, and no rows give none.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    bundler = Bundler(threshold, hashing)
    rows = embeddings.select("vec_id", col("embedding").alias("vector"))
    usable = rows.filter(_is_finite_nonzero()).withColumn("digest", _vector_digest())
    with scaffolding(embeddings.sparkSession, "embedding-groups") as keep:
        bundles = materialize(_build_bundles(usable, bundler, bundle_size), "bundles")
        outcomes = materialize(
            _compute_cluster_assignments(bundles, bundler), "distinct-vectors"
        )
        linked = salted_join(
            usable.drop("vector"), outcomes, "digest", "copies", "vec_id"
        )
        alone = rows.filter(~_is_finite_nonzero()).select("vec_id", lit(0), "vec_id")
        groups = linked.select("vec_id", "n_links", "component_id").union(alone)
        return keep(
            groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )


def _is_finite_nonzero() -> Column:
    finite = forall("vector", lambda part: F.abs(part) < math.inf)
    return coalesce(finite & exists("vector", lambda part: part != 0), lit(False))


def _vector_digest() -> Column:
    """128 bits that stand for a vector, so that its copies needn't carry it through a shuffle."""
    return concat_ws(":", *(F.hex(xxhash64(lit(seed), "vector")) for seed in (0, 1)))


def _build_bundles(vectors: DataFrame, bundler: Bundler, bundle_size: int) -> DataFrame:
    """Bundle the distinct vectors within their first cell; a crowded cell is salted first.

    This is the only shuffle of all vectors. Copies are merged both before and after it.
    """
    types = dict(vectors.dtypes)
    measured = vectors.select(
        "vec_id", "digest", "vector", size("vector").alias("width")
    )
    placed = measured.mapInArrow(
        bundler.place,
        f"""digest string, vector {types["vector"]}, width int, label {types["vec_id"]},
            copies long, cell long""",
    )
    sizes = placed.groupBy("cell").agg(
        count_distinct(xxhash64("digest")).alias("count")
    )
    crowded = materialize(sizes.filter(col("count") > bundle_size), "crowded-cells")
    salts = ceil(coalesce("count", lit(1)) / bundle_size)
    return (
        salted_join(placed, crowded, "cell", "count", "digest", "left")
        .withColumn("group", xxhash64("cell", pmod(xxhash64("digest"), salts)))
        .repartition(get_shuffle_partitions(vectors.sparkSession), "group")
        .groupBy("group", "digest", "width")
        .agg(
            F.min("label").alias("label"),
            F.sum("copies").alias("copies"),
            first("vector").alias("vector"),
        )
        .sortWithinPartitions("group", "digest")
        .mapInArrow(
            bundler.bundle,
            f"""width int, centre array<float>, radius double, weight long, members array<struct<
                digest string, label {types["vec_id"]}, copies long, links long,
                vector {types["vector"]}>>""",
        )
        .withColumn("bundle", monotonically_increasing_id())
    )


def split_skewed_buckets(bundles: DataFrame, bundler: Bundler) -> DataFrame:
    """The `LANES` of all `bundles`, with those that are too crowded for one task cut into tiles.

    A crowded lane's bundles are dealt into shares, and every two shares form a tile: a lane of its
    own. Any two bundles still meet, so the sample that finds such lanes costs no link.
    """

    def lanes_of(some: DataFrame) -> DataFrame:
        return some.select("bundle", "width", "members").mapInArrow(
            bundler.lanes, BUCKETS_SCHEMA
        )

    spark = bundles.sparkSession
    limit = rows_per_task(spark)
    if bundles.count() <= limit:
        return lanes_of(bundles)
    stride = max(limit // _SAMPLES_PER_TASK, 1)
    sample = lanes_of(bundles.filter(xxhash64("bundle") % stride == 0))
    sizes = sample.groupBy("lane").agg(
        ceil(2 * stride * count("*") / limit).alias("shares")
    )
    # Beyond one lane per partition, no lane has more rows than an average partition.
    crowded = (
        sizes.filter("shares > 2")
        .orderBy(desc("shares"))
        .limit(get_shuffle_partitions(spark))
    )
    shares = coalesce("shares", lit(1))
    own = pmod(xxhash64("lane", "bundle"), shares)
    other = (own + col("step")) % shares
    return (
        lanes_of(bundles)
        .join(broadcast(materialize(crowded, "crowded-lanes")), "lane", "left")
        .withColumn("step", explode(sequence(lit(1), greatest(shares - 1, lit(1)))))
        .withColumn("lane", xxhash64("lane", least(own, other), greatest(own, other)))
        .drop("shares", "step")
    )


def _find_candidate_pairs(bundles: DataFrame, bundler: Bundler) -> DataFrame:
    """Pairs of bundles of which one probes a cell of the other, and whose balls are near enough.

    Vectors with a common direction crowd the cells without being linked. So each bundle that has
    company takes its ball there once per lane, and only what passes a matrix product becomes a row.
    """
    spark = bundles.sparkSession
    with session_settings(spark, _COPARTITIONED_JOIN_CONF):
        meetings = materialize(_find_sketch_collisions(bundles, bundler), "meetings")
    key = xxhash64("bundle").alias("key")
    balls = bundles.select(
        key, "bundle", "centre", (col("radius") + _TOLERANCE).alias("radius")
    )
    pairs = (
        meetings.join(
            bitmap_prefilter(balls, meetings.select(key), "key").drop("key"), "bundle"
        )
        .repartition(get_shuffle_partitions(spark), "lane")
        .sortWithinPartitions("lane")
        .mapInArrow(bundler.near_pairs, "left long, right long")
    )
    return materialize(pairs.distinct(), "candidates")


def _find_sketch_collisions(bundles: DataFrame, bundler: Bundler) -> DataFrame:
    """Per lane and bundle, the `visits` on which it meets another with a similar enough sketch.

    One shuffle, of a row per bundle and lane, serves both sides of the join. Only after it do the
    rows unfold into their cells.
    """
    visits = (
        split_skewed_buckets(bundles, bundler)
        .repartition(get_shuffle_partitions(bundles.sparkSession), "lane")
        .withColumn("visit", explode("visits"))
        .withColumn("cell", shiftright("visit", 1))
    )
    filed = visits.filter(col("visit").bitwiseAND(1) == 1)
    flip_chance = math.acos(bundler.threshold) / math.pi
    flips = SKETCH_BITS * flip_chance
    most_flips = math.ceil(
        flips + _SKETCH_SIGMAS * math.sqrt(flips * (1 - flip_chance))
    )
    differing = expr(
        "bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high) - a.slack - b.slack"
    )
    ends = array(*(struct(f"{side}.bundle", f"{side}.visit") for side in "ab"))
    return (
        visits.alias("a")
        .join(filed.alias("b").hint("shuffle_hash"), ["lane", "cell"])
        .filter((col("a.bundle") != col("b.bundle")) & (differing <= most_flips))
        .select("lane", inline(ends))
        .distinct()
        .groupBy("lane", "bundle")
        .agg(collect_list("visit").alias("visits"))
    )


def _join_pair_values(pairs: DataFrame, bundles: DataFrame, value: Column) -> DataFrame:
    """Add `value` of the left bundle as `ours` and of the right one as `theirs`.

    Most bundles are in no pair, and are set aside before the joins shuffle them.
    """
    ends = pairs.select(
        explode(array(xxhash64("left"), xxhash64("right"))).alias("key")
    )
    paired = bitmap_prefilter(
        bundles.withColumn("key", xxhash64("bundle")), ends, "key"
    )
    for end, name in (("left", "ours"), ("right", "theirs")):
        pairs = pairs.join(
            paired.select(col("bundle").alias(end), value.alias(name)), end
        )
    return pairs.select("left", "right", "ours", "theirs")


def _verify_candidate_pairs(
    bundles: DataFrame, bundler: Bundler
) -> tuple[DataFrame, DataFrame]:
    """The pairs of bundles that their bounds show to be wholly linked, and the others' `GAINS`."""
    squares = zip_with(
        "ours.centre",
        "theirs.centre",
        lambda a, b: (a.cast("double") - b.cast("double")) ** 2,
    )
    balls = _join_pair_values(
        _find_candidate_pairs(bundles, bundler),
        bundles,
        struct("centre", "radius", "weight"),
    ).select(
        "left",
        "right",
        col("ours.weight").alias("left_weight"),
        col("theirs.weight").alias("right_weight"),
        sqrt(aggregate(squares, lit(0.0), lambda total, part: total + part)).alias(
            "gap"
        ),
        (col("ours.radius") + col("theirs.radius") + _TOLERANCE).alias("radii"),
    )
    balls = materialize(balls, "bounded-pairs")
    all_close = col("gap") + col("radii") <= bundler.reach
    none_close = col("gap") - col("radii") > bundler.reach
    unclear = _join_pair_values(
        balls.filter(~all_close & ~none_close), bundles, col("members")
    )
    return balls.filter(all_close), materialize(
        unclear.mapInArrow(bundler.compare, LINK_COUNTS_SCHEMA), "gains"
    )


def _compute_cluster_assignments(bundles: DataFrame, bundler: Bundler) -> DataFrame:
    """`n_links`, `component_id` and `copies` for the `digest` of each distinct vector."""
    wholly, partly = _verify_candidate_pairs(bundles, bundler)
    links = wholly.select("left", "right").union(partly.select("left", "right"))
    labels = bundles.select("bundle", array_min("members.label")).toDF("node", "label")
    components = label_components(
        contract_edges_locally(links.toDF("node", "parent")), labels
    )
    by_bundle = (
        wholly.select("left", "right_weight")
        .union(wholly.select("right", "left_weight"))
        .groupBy(col("left").alias("bundle"))
        .agg(F.sum("right_weight").alias("shared_gain"))
    )
    by_member = (
        partly.select(inline(arrays_zip("digests", "gains")))
        .groupBy(col("digests").alias("digest"))
        .agg(F.sum("gains").alias("own_gain"))
    )
    without_vectors = transform("members", lambda member: member.dropFields("vector"))
    gained = zeroifnull("shared_gain") + zeroifnull("own_gain")
    return (
        bundles.select("bundle", without_vectors.alias("members"))
        .join(by_bundle, "bundle", "left")
        .join(components.withColumnRenamed("node", "bundle"), "bundle", "left")
        .withColumn(
            "component_id", coalesce("component_id", array_min("members.label"))
        )
        .select("component_id", "shared_gain", inline("members"))
        .join(by_member, "digest", "left")
        .select(
            "digest", "copies", (col("links") + gained).alias("n_links"), "component_id"
        )
    )
