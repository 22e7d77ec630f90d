"""What reviewing the same businesses says about businesses and users.

Jobs on the ``reviews`` table: similar businesses, groups of accounts that
review alike, orders in which businesses are visited, recommendations, pairs
that attract the same people, and ratings freed from the reviewers' leniency.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.chance import PAIRS, pairs_beyond_chance
from basketry.operators.leniency import adjusted_means
from basketry.operators.sequences import SEQUENCES, frequent_sequences
from basketry.operators.similarity import most_similar, similar_members
from basketry.operators.taste import unseen_favourites
from basketry.plans.common import review_pairs, saved_baskets, user_support, workspace

# Similar businesses shown with each business, and businesses recommended to each user.
SHOWN_SIMILAR = RECOMMENDED = 10
# Accounts are linked when they share this many businesses and this part of all they reviewed.
MIN_COMMON, MIN_SHARE = 3, Fraction(1, 2)
# How strongly adjusted ratings are drawn to the mean: as by this many reviews that equal it.
RATING_PULL = 5

_HELD = """held AS (
    SELECT DISTINCT user_id AS u, business_id AS b FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""

# Reference SQL (DuckDB): every pair of businesses with a common reviewer, ranked by Jaccard similarity.
SIMILAR_BUSINESSES_SQL = f"""WITH {_HELD},
sizes AS (SELECT b, count(*) AS n FROM held GROUP BY b),
common AS (SELECT x.b AS a, y.b AS b, count(*) AS n FROM held x JOIN held y ON x.u = y.u AND x.b <> y.b GROUP BY ALL),
scored AS (
    SELECT a, c.b, c.n, c.n::DOUBLE / (s.n + t.n - c.n) AS similarity
    FROM common c JOIN sizes s ON s.b = c.a JOIN sizes t ON t.b = c.b
)
SELECT a AS business_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b)::INTEGER AS rank,
       b AS similar_id, n AS n_common, similarity
FROM scored QUALIFY rank <= 10"""

# Reference SQL: links between users, and the users that chains of links reach.
CO_REVIEWER_GROUPS_SQL = f"""WITH RECURSIVE {_HELD},
sizes AS (SELECT u, count(*) AS n FROM held GROUP BY u),
common AS (SELECT x.u AS a, y.u AS b, count(*) AS n FROM held x JOIN held y ON x.b = y.b AND x.u <> y.u GROUP BY ALL),
links AS (
    SELECT a, b FROM common c JOIN sizes s ON s.u = c.a JOIN sizes t ON t.u = c.b
    WHERE c.n >= 3 AND 2 * c.n >= s.n + t.n - c.n
),
reached(u, v) AS (SELECT a, a FROM links UNION SELECT r.u, l.b FROM reached r JOIN links l ON l.a = r.v)
SELECT u AS user_id, min(v) AS group_id, count(*) AS group_size FROM reached GROUP BY u"""

# Reference SQL: sequences grow by a later review; each user's earliest end of every sequence is kept.
FREQUENT_REVIEW_SEQUENCES_SQL = """WITH RECURSIVE events AS (
    SELECT DISTINCT user_id AS u, business_id AS b, date AS t FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
params AS (SELECT greatest(4, CAST(ceil(count(DISTINCT u) / 1000.0) AS BIGINT)) AS s FROM events),
held(u, sequence, ended) AS (
    SELECT u, [b], min(t) FROM events GROUP BY u, b
    QUALIFY count(*) OVER (PARTITION BY b) >= (SELECT s FROM params)
    UNION ALL
    SELECT u, sequence, ended FROM (
        SELECT h.u, list_append(h.sequence, e.b) AS sequence, min(e.t) AS ended
        FROM held h JOIN events e ON e.u = h.u AND e.t > h.ended GROUP BY h.u, h.sequence, e.b
    ) QUALIFY count(*) OVER (PARTITION BY sequence) >= (SELECT s FROM params)
)
SELECT sequence, len(sequence)::INTEGER AS length, count(*) AS support FROM held GROUP BY sequence"""


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten businesses whose reviewers overlap most with each business's own."""
    found = most_similar(review_pairs(spark, data_dir), "business_id", "user_id", SHOWN_SIMILAR,
                         workspace(spark, "similar-businesses"))
    return found.withColumnsRenamed({"item": "business_id", "similar": "similar_id"})


def co_reviewer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that review largely the same businesses, to be checked for coordinated reviewing."""
    found = similar_members(review_pairs(spark, data_dir), "user_id", "business_id", MIN_COMMON, MIN_SHARE,
                            workspace(spark, "co-reviewer-groups"))
    return found.withColumnRenamed("member", "user_id")


def frequent_review_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that many users review one after the other, as sequences of every length."""
    rows = review_pairs(spark, data_dir, ["date"])
    n_users = rows.select(F.count_distinct("user_id")).first()[0]
    if not n_users:
        return spark.createDataFrame([], SEQUENCES)
    return frequent_sequences(rows, "user_id", "business_id", "date", user_support(n_users),
                              workspace(spark, "review-sequences"))


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten businesses for each user that the user hasn't reviewed, by tastes learned from all reviews."""
    found = unseen_favourites(review_pairs(spark, data_dir, ["stars"]), "user_id", "business_id", "stars", RECOMMENDED,
                              workspace(spark, "learned-recommendations"))
    return found.withColumnsRenamed({"user": "user_id", "item": "business_id"})


def co_reviews_beyond_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of businesses with many common reviewers, and whether their popularity alone explains these."""
    ws = workspace(spark, "co-reviews-beyond-chance")
    baskets, n_users = saved_baskets(review_pairs(spark, data_dir), "user_id", "business_id", ws)
    if not n_users:
        return spark.createDataFrame([], PAIRS)
    return pairs_beyond_chance(baskets, "user_id", user_support(n_users), ws)


def adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating of each business without its reviewers' strictness or leniency; few reviews count for less."""
    reviews = review_pairs(spark, data_dir, ["review_id", "stars"]).where(F.col("stars").between(1, 5))
    found = adjusted_means(reviews.dropDuplicates(["review_id"]), "user_id", "business_id", "stars", RATING_PULL,
                           workspace(spark, "adjusted-ratings"))
    return found.withColumnsRenamed(
        {"item": "business_id", "n": "n_reviews", "mean": "mean_stars", "adjusted": "adjusted_stars"})
