"""Find credentials in text, and link the parts of credentials that are spread over several places.

Passwords and keys that are assigned by name, access key ids and long hexadecimal strings count
by themselves.  Login names, mixed strings and endpoints are weak: each is reported only when
complementary parts stand near it in the same document.

Positions are code points, with the end exclusive.  Null and empty texts have no parts.  Each row
is read by itself, also if its document id is null or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root
from streamlens.tables import read_table


@dataclass(frozen=True)
class Part:
    """A kind of credential part: ``group`` must have ``least`` characters and match ``also``."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    also: str = ""
    weak: bool = False

    def accepts(self, value: F.Column) -> F.Column:
        long_enough = F.length(value) >= self.least
        return long_enough & value.rlike(self.also) if self.also else long_enough


PARTS = (
    Part("assign", "secret",
         r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Part("access", "identifier", r"AKIA[A-Z0-9]+", 0, 20),
    Part("hex", "secret", r"[0-9a-f]{24,}"),
    Part("login", "identifier",
         r"""(?i:(client_?id|account_?id|user_?id|username|login))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
         2, 3, weak=True),
    Part("mixed", "secret", r"[A-Za-z0-9+/_-]{24,}={0,2}", also=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", weak=True),
    Part("endpoint", "endpoint", r"""[A-Za-z][A-Za-z0-9+.-]{1,30}://[^\x00-\x20"'<>]+""", weak=True),
)
#: Characters between parts that may belong together.
SCOPE = 200
MARK = "[secret]"
_ORDER = {part.kind: k for k, part in enumerate(PARTS)}


def row_key(doc_id: str = "doc_id", text: str = "text") -> F.Column:
    """A key of a document's id, which may be null, and its text; rows that share it have the same parts."""
    named = F.coalesce(F.concat(F.lit("="), F.col(doc_id).cast("string")), F.lit(""))
    return F.concat(named, F.md5(F.col(text).cast("binary")))


def find_parts(docs: DataFrame) -> DataFrame:
    """All parts in the whole texts: ``row`` (see ``row_key``), ``doc_id``, ``kind``, ``start`` and ``end``.

    A kind's matches don't overlap.  The text is split at its matches; running sums of the
    lengths of gaps and matches give the positions.  Equal rows are summed apart and told once.
    """
    text = F.col("text")
    scans = []
    for part in PARTS:
        gaps = F.transform(F.split(text, part.pattern, -1), F.length)
        found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
        checked = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group)) if part.group else found
        good = F.transform(checked, part.accepts)
        matches = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), good.alias("good"))
        scans.append(F.when(text.rlike(part.pattern), F.struct(F.lit(part.kind).alias("kind"), matches.alias("matches"))))
    one_scan = docs.select(row_key().alias("row"), "doc_id", F.monotonically_increasing_id().alias("copy"),
                           F.array_compact(F.array(*scans)).alias("scans"))
    one_kind = one_scan.select("row", "doc_id", "copy", F.explode("scans").alias("scan"))
    rows = one_kind.select("row", "doc_id", "copy", "scan.kind", F.posexplode("scan.matches").alias("turn", "m"))
    so_far = Window.partitionBy("row", "copy", "kind").orderBy("turn")
    return (
        rows.withColumn("end", F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(so_far))
        .where("m.good")
        .select("row", "doc_id", "kind", (F.col("end") - F.col("m.size")).cast("long").alias("start"), "end")
        .distinct()
    )


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts that have their complement within ``scope`` characters.

    A login needs a secret, a mixed string needs an identifier or endpoint, and an endpoint
    needs both an identifier and a secret.  Parts meet in stretches of ``scope`` characters, so
    each is compared with its neighbours only.
    """
    roles = F.create_map(*(F.lit(x) for part in PARTS for x in (part.kind, part.role)))
    weak = F.col("kind").isin([part.kind for part in PARTS if part.weak])
    near = parts.select("row", roles[F.col("kind")].alias("role"), F.col("start").alias("near_start"),
                        F.col("end").alias("near_end"))
    near = near.withColumn("stretch", F.explode(F.sequence(
        F.floor(F.col("near_start") / scope), F.floor(F.col("near_end") / scope))))
    asked = parts.where(weak).withColumn("stretch", F.explode(F.sequence(
        F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))))
    apart = ((F.col("near_start") >= F.col("end")) & (F.col("near_start") - F.col("end") <= scope)) \
        | ((F.col("near_end") <= F.col("start")) & (F.col("start") - F.col("near_end") <= scope))
    met = (
        asked.join(near, ["row", "stretch"]).where(apart)
        .groupBy("row", "doc_id", "kind", "start", "end")
        .agg(*(F.max(F.col("role") == role).alias(role) for role in ("secret", "identifier", "endpoint")))
    )
    complete = F.when(F.col("kind") == "login", F.col("secret")) \
        .when(F.col("kind") == "mixed", F.col("identifier") | F.col("endpoint")) \
        .otherwise(F.col("secret") & F.col("identifier"))
    return met.where(complete).select("row", "doc_id", "kind", "start", "end")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Parts that count by themselves and linked weak parts: ``row``, ``doc_id``, ``kind``, ``start``, ``end``."""
    checkpoint_root(docs.sparkSession)
    parts = find_parts(docs).checkpoint()
    strong = parts.where(F.col("kind").isin([part.kind for part in PARTS if not part.weak]))
    return strong.unionByName(link_parts(parts))


def _written(spans: F.Column) -> F.Column:
    """Spans by start, then kind, as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets in every row."""
    order = F.create_map(*(F.lit(x) for pair in _ORDER.items() for x in pair))
    strong = [part.kind for part in PARTS if not part.weak]
    span = F.struct("start", order[F.col("kind")].alias("order"), "end", "kind")
    by_row = find_secrets(docs).groupBy("row").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in strong),
        F.collect_list(span).alias("found"))
    written = by_row.select(
        "row", *(f"n_{kind}" for kind in strong),
        _written(F.filter("found", lambda s: s["kind"].isin(strong))).alias("base"), _written(F.col("found")).alias("spans"))
    return docs.select("doc_id", row_key().alias("row")).join(written, "row", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in strong),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    return report_secrets(read_table(spark, data_dir, "documents"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by ``MARK``; overlapping ones by a single mark."""
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        find_secrets(docs).select("row", "start", "end")
        .withColumn("kept_from", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("row").agg(
            F.max("end").alias("last_end"),
            F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("kept_from"), F.struct("kept_from", "start")))).alias("kept"))
    )
    text = F.col("d.text")
    pieces = F.transform("c.kept", lambda k: F.substring(text, k["kept_from"] + 1, k["start"] - k["kept_from"]))
    tail = F.substring(text, F.col("c.last_end") + 1, F.length(text))
    clean = F.array_join(F.concat(pieces, F.array(tail)), MARK)
    changed = {"text": clean, "n_chars": F.length(clean).cast("long")}
    columns = [
        F.when(F.col("c.kept").isNotNull(), changed[c]).otherwise(F.col(f"d.{c}")).alias(c) if c in changed else F.col(f"d.`{c}`")
        for c in docs.columns]
    return docs.alias("d").join(cuts.alias("c"), row_key("d.doc_id", "d.text") == F.col("c.row"), "left").select(*columns)
