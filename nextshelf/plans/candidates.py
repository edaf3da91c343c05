"""Co-occurrence candidate generation: collaborative filtering, association rules and user interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.jobs.candidates import run_basket_rules, run_item_cf
from nextshelf.operators import baskets, behaviour, edges, item_cf
from nextshelf.plans import inputs
from nextshelf.sources.tables import ScratchDatabase, load


def item_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 neighbours by rating similarity, including ties."""
    database = ScratchDatabase(spark, data_dir)
    return run_item_cf(
        spark, database.attach("ratings"), database.table("similar_items")
    )


def active_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who rated each item, excluding single-item users and bulk accounts."""
    return item_cf.item_popularity(load(spark, data_dir, "ratings"))


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 bought-together rules by lift, including ties."""
    database = ScratchDatabase(spark, data_dir)
    return run_basket_rules(
        spark, database.attach("baskets"), database.table("bought_together")
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size that appear in at least three baskets."""
    itemsets_df = baskets.frequent_itemsets(inputs.baskets(spark, data_dir))
    itemset_text = F.array_join("items", " ")
    item_count = F.size("items")
    return itemsets_df.select(
        itemset_text.alias("itemset"), item_count.alias("item_count"), "basket_count"
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-consequent association rules that meet the minimum support and confidence."""
    rules_df = baskets.association_rules(inputs.baskets(spark, data_dir))
    return rules_df.withColumn("antecedent", F.array_join("antecedent", " "))


def i2i_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 neighbours from an external item-to-item table, with tied and strict ranks."""
    return edges.top_neighbours(edges.clean_edges(load(spark, data_dir, "i2i_edges")))


def user_item_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each active user's items and relevance scores in chronological order."""
    return behaviour.user_histories(load(spark, data_dir, "behaviour_log"))


def denoised_user_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's interest in the items they interacted with, correcting for popularity bias."""
    return behaviour.user_interests(load(spark, data_dir, "behaviour_log"))


ACTIVE_RATINGS_SQL = """
active AS (
  SELECT user_id, item_id, max(rating) AS rating, count(*) OVER (PARTITION BY user_id) AS n
  FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
  GROUP BY user_id, item_id QUALIFY n BETWEEN 2 AND 3000),
popularity AS (SELECT item_id, count(*) AS user_count FROM active GROUP BY item_id)"""

ITEM_POPULARITY_SQL = f"WITH {ACTIVE_RATINGS_SQL} SELECT * FROM popularity"

ITEM_SIMILARITIES_SQL = f"""{ACTIVE_RATINGS_SQL},
rated AS (SELECT * FROM active JOIN popularity USING (item_id)),
similarities AS (
  SELECT a.item_id AS item1, b.item_id AS item2,
         avg(1 / (1 + abs(a.rating - b.rating)) / ln(1 + a.n)) / sqrt(max(a.user_count * b.user_count)) AS sim
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY item1, item2)"""

TOP_SIMILAR_ITEMS_SQL = f"""
WITH {ITEM_SIMILARITIES_SQL}
SELECT * FROM similarities QUALIFY rank() OVER (PARTITION BY item1 ORDER BY round(sim, 9) DESC) <= 10"""

PAIR_RULES_SQL = f"""{inputs.BASKET_ITEMS_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM basket_items),
rules AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) / b.n AS share,
         count(*) * (SELECT count(*) FROM baskets) / (a.n * b.n) AS lift
  FROM counted a JOIN counted b ON a.basket_id = b.basket_id AND a.item <> b.item
  GROUP BY a.item, b.item, a.n, b.n HAVING count(*) >= 3 AND 10 * count(*) >= a.n)"""

TOP_PAIR_RULES_SQL = f"""
WITH {PAIR_RULES_SQL}
SELECT antecedent, consequent, lift FROM rules
QUALIFY rank() OVER (PARTITION BY antecedent ORDER BY share DESC) <= 10"""

ITEMSET_COUNTS_SQL = f"""{inputs.BASKET_ITEMS_SQL},
held(basket_id, items, basket_count) AS (
  SELECT basket_id, [item], count(*) OVER (PARTITION BY item) FROM basket_items
  UNION ALL
  SELECT basket_id, list_append(items, item), count(*) OVER (PARTITION BY items, item)
  FROM held JOIN basket_items USING (basket_id) WHERE basket_count >= 3 AND item > items[-1]),
itemsets AS (SELECT DISTINCT items, basket_count FROM held WHERE basket_count >= 3)"""

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {ITEMSET_COUNTS_SQL}
SELECT array_to_string(items, ' ') AS itemset, len(items)::INT AS item_count, basket_count FROM itemsets"""

ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {ITEMSET_COUNTS_SQL},
splits AS (
  SELECT list_filter(items, lambda x: x <> consequent) AS rest, consequent, basket_count
  FROM (SELECT *, unnest(items) AS consequent FROM itemsets))
SELECT array_to_string(rest, ' ') AS antecedent, consequent, s.basket_count,
       s.basket_count / x.basket_count AS confidence,
       confidence * (SELECT count(*) FROM baskets) / y.basket_count AS lift
FROM splits s JOIN itemsets x ON x.items = rest JOIN itemsets y ON y.items = [consequent]
WHERE 10 * s.basket_count >= x.basket_count"""

TOP_NEIGHBOURS_SQL = f"""
WITH {inputs.EDGES_SQL}
SELECT *, rank() OVER (PARTITION BY item1 ORDER BY score DESC)::INT AS tied_rank,
       row_number() OVER (PARTITION BY item1 ORDER BY score DESC, item2)::INT AS strict_rank
FROM edges QUALIFY tied_rank <= 10"""

USER_HISTORIES_SQL = f"""
WITH {inputs.EVENTS_SQL}
SELECT user_id, count(*) AS event_count, list(item_id ORDER BY ts, event_id) AS item_ids,
       list(if(isfinite(relevance), relevance, 0) ORDER BY ts, event_id) AS relevances
FROM placed_events GROUP BY user_id HAVING count(DISTINCT item_id) BETWEEN 2 AND 3000"""

USER_INTERESTS_SQL = """
WITH counts AS (
  SELECT user_id, item_id, count(DISTINCT event_id) AS c, sum(count(DISTINCT event_id)) OVER (PARTITION BY item_id) AS p
  FROM behaviour_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id),
noise AS (SELECT *, p / sum(p) OVER (PARTITION BY user_id) AS q FROM counts),
marked AS (
  SELECT *, (1 / 9 + sum(q) OVER best) / sum(c) OVER best > q / c AS kept FROM noise
  WINDOW best AS (PARTITION BY user_id ORDER BY c / p DESC, item_id)),
levels AS (SELECT user_id, sum(c) / (1 + 9 * sum(q)) AS level FROM marked WHERE kept GROUP BY user_id)
SELECT user_id, item_id, c AS event_count, round(greatest(0, c / level - 9 * q), 9) AS interest
FROM noise JOIN levels USING (user_id)"""
