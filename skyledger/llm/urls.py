"""Judge page addresses by written rules and by rules mined from labelled addresses.

Spark's FP-growth finds combinations of address tokens that go with one label.
Rules with enough support and confidence are kept, indexed by their rarest
token, and matched to addresses that no written rule covers.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null.

    A rule such as `example.com/de/` fits its host, all subdomains, and paths that
    start with /de/.
    """
    fits = []
    for rule, verdict in rules.items():
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest),
                           F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of host and path, marked by where they stand."""
    parts = F.concat(F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x)),
                     F.transform(F.split(path, r"[/.]"), lambda x: F.concat(F.lit("path:"), x)))
    return F.array_distinct(F.filter(parts, lambda x: F.length(x) > 5))


def _split_tokens(labelled: DataFrame) -> DataFrame:
    """Rows of (tokens, verdict) as (sure, mixed, verdict), so that few combinations remain.

    `sure` holds the tokens that occur with one verdict only, `mixed` the others; of mixed
    tokens that always occur together, only the first stays.
    """
    kinds = labelled.groupBy("tokens").agg(F.collect_set("verdict").alias("verdicts"))
    each = kinds.select("tokens", "verdicts", F.explode("tokens").alias("token"))
    rows = [F.count("*"), *(F.bit_xor(F.xxhash64(F.lit(i), "tokens")) for i in range(2))]
    tokens = each.groupBy("token").agg(F.array(*rows).alias("rows"), (F.size(F.array_distinct(F.flatten(F.collect_set("verdicts")))) == 1).alias("sure"))
    first = tokens.filter("not sure").groupBy("rows").agg(F.min("token").alias("token"), F.lit(False).alias("sure"))
    kept = tokens.filter("sure").select("token", "sure").unionByName(first.select("token", "sure"))
    split = each.join(kept, "token").groupBy("tokens").agg(
        F.collect_list(F.when(F.col("sure"), F.col("token"))).alias("sure"), F.collect_list(F.when(~F.col("sure"), F.col("token"))).alias("mixed"))
    return labelled.join(split, "tokens").select("sure", "mixed", "verdict")


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9, min_rows: int = 3) -> DataFrame:
    """Rules (antecedent array of tokens, verdict, confidence, support) from rows of (tokens, verdict).

    A rule must hold in at least `min_rows` rows. It is dropped if a part of it already
    gives the same verdict with as much confidence. For that reason a token that occurs
    with one verdict only is a rule by itself and is kept out of longer ones, and tokens
    that always occur together count as one. So a long path that many addresses share
    costs no more than a short one.
    """
    split = _split_tokens(labelled.dropna()).checkpoint()
    rows = split.count()
    support = max(min_support, min_rows / max(rows, min_rows))
    single = (split.select("verdict", F.explode("sure").alias("token")).groupBy("token", "verdict").count()
              .select(F.array("token").alias("antecedent"), "verdict", F.lit(1.0).alias("confidence"), (F.col("count") / max(rows, 1)).alias("support"))
              .filter(F.col("support") >= support))
    items = split.select(F.array_union("mixed", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items).associationRules
    rules = rules.select("antecedent", F.col("consequent")[0].alias("verdict"), "confidence", "support").filter(
        "verdict like 'verdict:%' and not exists(antecedent, x -> x like 'verdict:%')")
    rules = rules.withColumn("verdict", F.expr("substring(verdict, 9)")).checkpoint()
    short = rules.select(F.explode("antecedent").alias("token"), F.col("antecedent").alias("part"), "verdict",
                         F.col("confidence").alias("sure"))
    beaten = (rules.withColumn("token", F.explode("antecedent")).join(short, ["token", "verdict"])
              .filter("size(part) < size(antecedent) and sure >= confidence and size(array_except(part, antecedent)) = 0")
              .select("antecedent", "verdict").distinct())
    return rules.join(beaten, ["antecedent", "verdict"], "left_anti").unionByName(single)


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest mined verdict for each row of (page_id, tokens) that a rule fits."""
    tokens = rules.select("antecedent", "verdict", "confidence", "support", F.explode("antecedent").alias("token"))
    often = tokens.groupBy("token").agg(F.sum("support").alias("often"))
    rank = Window.partitionBy("antecedent", "verdict").orderBy("often", "token")
    index = tokens.join(often, "token").withColumn("rank", F.row_number().over(rank)).filter("rank = 1").drop("rank", "often")
    hits = (addresses.select("page_id", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .filter("size(array_except(antecedent, tokens)) = 0"))
    best = F.max(F.struct("confidence", "support", "verdict", F.array_join("antecedent", " ").alias("mined_rule"))).alias("best")
    return hits.groupBy("page_id").agg(best).select("page_id", "best.verdict", "best.mined_rule")


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow", min_support: float = 0.002,
               min_confidence: float = 0.9) -> DataFrame:
    """Host, path, rule and verdict of each page (page_id, url).

    The longest fitting rule decides. Addresses it covers are the labels from which
    token rules are mined for the others; where none fits, `default` holds, as for a
    null url or one without ://, which have an empty host and path.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fit = written_rule(F.col("host"), F.col("path"), rules)
    judged = (split.withColumn("fit", fit).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
              .select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("written"), "tokens"))
    mined = mine_rules(judged.select("tokens", F.col("written").alias("verdict")), min_support, min_confidence)
    found = match_rules(judged.filter("written is null"), mined)
    return judged.drop("tokens").join(found, "page_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("written", "verdict", F.lit(default)).alias("verdict"), "mined_rule")
