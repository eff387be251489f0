"""Related posts: for every post, those whose tags are most alike.

Posts with equal tags have the same neighbours, so the search runs over
distinct tag sets, each with its first few posts.  Two sets whose similarity
is at least t share one of the first ``n - ceil(t * n) + 1`` tags of each,
when all sets list their rarest tags first.  The search starts at a high
similarity, where few tags have to match, and only sets that haven't found
enough posts go on to a lower one.  So a common tag brings sets together only
where nothing closer exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlane.functions.text import tags_of
from feedlane.operators import top_per_group
from feedlane.plans.cleaning import CLEAN_PIN_SQL, clean_feed
from feedlane.session import stored

#: Least similarities of the search's steps, in quarters; at the last, one common tag is enough.
STEPS = (3, 2, 1, 0)


def tag_sets(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The posts (``unique_id, set_id``), and the distinct tag sets (``set_id, tags``), rarest tags first.

    A set's id is its smallest post.
    """
    tagged = posts.filter("unique_id is not null").select("unique_id", F.explode(tags_of(F.col("tag_list"))).alias("tag"))
    tagged = tagged.groupBy("unique_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    sets = stored(tagged.groupBy("tags").agg(F.min("unique_id").alias("set_id")), "tag-sets")
    members = stored(tagged.join(sets, "tags").select("unique_id", "set_id"), "tagged-posts")
    each = sets.select("set_id", F.explode("tags").alias("tag"))
    ordered = each.join(each.groupBy("tag").agg(F.count("*").alias("n")), "tag").groupBy("set_id")
    return members, ordered.agg(F.array_sort(F.collect_list(F.struct("n", "tag"))).getField("tag").alias("tags"))


def _first_tags(sets: DataFrame, quarters: int) -> DataFrame:
    """``set_id, tags, tag``: the tags of which sets at least ``quarters`` / 4 alike share one."""
    n = F.size("tags")
    length = F.least(n, n - F.ceil(n * quarters / 4).cast("int") + 1)
    return sets.select("set_id", "tags", F.explode(F.slice("tags", F.lit(1), length)).alias("tag"))


def _enough(similarity: Column, posts: Column, least: int) -> Column:
    """Whether less similar sets than this can be left out, given how many posts more similar ones have."""
    closer = Window.partitionBy("set_id").orderBy(similarity.desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    alike = Window.partitionBy("set_id", similarity)
    return F.sum(posts).over(closer) - F.sum(posts).over(alike) >= least


def related_by_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """``unique_id, rank, related_id, similarity``: the ``k`` other posts (``unique_id, tag_list``) with the most similar tags.

    Similarity is the share of common tags among all tags of both posts.  Ties
    go to the smaller id; posts without a common tag are never related.
    """
    members, sets = tag_sets(posts)
    # a post may be among its own set's first, so one more is needed
    first = top_per_group(members, ["set_id"], [F.col("unique_id")], k + 1).groupBy("set_id").agg(F.array_sort(F.collect_list("unique_id")).alias("posts"))
    sets = stored(sets.join(first, "set_id"), "sets")
    targets = sets.select(F.col("set_id").alias("other"), F.size("posts").alias("n_posts"))
    open_sets, found = sets.select("set_id", "tags"), None
    for quarters in STEPS:
        mine, theirs = _first_tags(open_sets, quarters), _first_tags(sets, quarters)
        pairs = mine.join(theirs.select(F.col("set_id").alias("other"), F.col("tags").alias("other_tags"), "tag"), "tag")
        common = F.size(F.array_intersect("tags", "other_tags"))
        similarity = common / (F.size("tags") + F.size("other_tags") - common)
        pairs = pairs.select("set_id", "other", similarity.alias("similarity")).filter(F.col("similarity") >= quarters / 4).distinct()
        pairs = stored(pairs.join(targets, "other"), "pairs")
        counts = pairs.groupBy("set_id").agg(F.sum("n_posts").alias("n"))
        done = counts.filter(F.col("n") > k).select("set_id")
        kept = pairs.join(done, "set_id", "left_semi") if quarters else pairs
        found = kept if found is None else found.unionByName(kept)
        open_sets = stored(open_sets.join(done, "set_id", "left_anti"), "open")
    near = found.withColumn("enough", _enough(F.col("similarity"), F.col("n_posts"), k + 1)).filter("not enough")
    near = near.join(sets.select(F.col("set_id").alias("other"), "posts"), "other").select("set_id", "similarity", F.explode("posts").alias("related_id"))
    order = [F.desc("similarity"), F.col("related_id").asc()]
    best = top_per_group(near, ["set_id"], order, k + 1, "place").groupBy("set_id")
    best = best.agg(F.array_sort(F.collect_list(F.struct("place", "related_id", "similarity"))).alias("best"))
    others = members.join(best, "set_id").select("unique_id", F.slice(F.filter("best", lambda b: b["related_id"] != F.col("unique_id")), 1, k).alias("others"))
    return others.select("unique_id", F.posexplode("others").alias("rank", "other")).select("unique_id", (F.col("rank") + 1).alias("rank"), "other.related_id", "other.similarity")


def related_posts(spark: SparkSession, root: str) -> DataFrame:
    """For every post of the archive, the ten others with the most similar tags."""
    return related_by_tags(clean_feed(spark, root, "pin"))


# All pairs of posts with a common tag, for the tests.
RELATED_POSTS_SQL = rf"""
WITH tagged AS (
  SELECT DISTINCT unique_id, regexp_replace(unnest(string_split(tag_list, ',')), '^\s+|\s+$', '', 'g') AS tag FROM ({CLEAN_PIN_SQL})
  WHERE unique_id IS NOT NULL AND tag_list IS NOT NULL AND NOT contains(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e')
), posts AS (SELECT unique_id, count(*) AS n FROM tagged WHERE tag <> '' GROUP BY ALL),
pairs AS (
  SELECT a.unique_id, b.unique_id AS related_id, count(*) AS common FROM tagged a JOIN tagged b USING (tag)
  WHERE tag <> '' AND a.unique_id <> b.unique_id GROUP BY ALL
)
SELECT unique_id, CAST(place AS INTEGER) AS rank, related_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY similarity DESC, related_id) AS place FROM (
    SELECT p.unique_id, related_id, common / (a.n + b.n - common) AS similarity
    FROM pairs p JOIN posts a ON p.unique_id = a.unique_id JOIN posts b ON related_id = b.unique_id)
) WHERE place <= 10
"""
