"""Reports over stored releases: retired variants, remapped positions, summaries, strain overlap and VCF export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.operators.genotypes import population_names, populations_per_variant
from varloom.operators.maintenance import release_rows
from varloom.operators.tracks import named_populations
from varloom.session import checkpoint_root, new_work_dir
from varloom.sources.positions import good_positions
from varloom.sources.store import file_names
from varloom.sources.tables import read_table

VCF_HEADER = "##fileformat=VCFv4.3\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"
GROUP = ["source", "map_key"]


def follow_merges(merges: DataFrame, current: DataFrame) -> DataFrame:
    """``(snp_name, current_name, merges)`` of every former name that merges lead to a current one.

    Each name's pointer doubles its reach per round, so a path of n merges takes
    log2(n) rounds. Names whose path ends elsewhere drop out; a path still open
    after as many steps as there are merges runs in a circle.
    """
    checkpoint_root(merges.sparkSession)
    latest = merges.groupBy("old_snp_name").agg(F.min_by("snp_name", F.struct(-F.col("build_id"), "snp_name")).alias("to"))
    goals = current.select(F.col("snp_name").alias("to"), F.lit(True).alias("reached"))
    jumps = (latest.join(current, latest["old_snp_name"] == current["snp_name"], "left_anti").join(goals, "to", "left")
             .select(F.col("old_snp_name").alias("snp_name"), "to", F.lit(1).alias("steps"),
                     F.coalesce("reached", F.lit(False)).alias("reached")).checkpoint())
    longest, reach = jumps.count(), 1
    while reach <= longest and not jumps.where("not reached").isEmpty():
        following = jumps.select(F.col("snp_name").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"),
                                 F.col("reached").alias("arrives"))
        moved = jumps.where("not reached").join(following, "to").select(
            "snp_name", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), F.col("arrives").alias("reached"))
        jumps = jumps.where("reached").unionByName(moved).checkpoint()
        reach *= 2
    return jumps.where("reached").select("snp_name", F.col("to").alias("current_name"), F.col("steps").alias("merges"))


def retired_variants(old: DataFrame, new: DataFrame, merges: DataFrame) -> DataFrame:
    """What became of each variant name of ``old``: kept in ``new``, merged into a name of it, or withdrawn."""
    current = new.select("snp_name").distinct()
    kept = current.select("snp_name", F.lit(True).alias("kept"))
    names = old.select("snp_name").distinct().join(kept, "snp_name", "left").join(follow_merges(merges, current), "snp_name", "left")
    return names.select(
        "snp_name",
        F.when(F.col("kept"), "kept").when(F.col("current_name").isNotNull(), "merged").otherwise("withdrawn").alias("status"),
        F.when(F.col("kept"), F.col("snp_name")).otherwise(F.col("current_name")).alias("current_name"),
        F.when(F.col("kept"), 0).otherwise(F.col("merges")).cast("int").alias("merges"))


def compare_places(exported: DataFrame, remapped: DataFrame) -> DataFrame:
    """Per variant name, its distinct places on each side and whether both sides use the same chromosomes."""
    place = ["snp_name", "chromosome", "position"]
    both = exported.select(*place, F.lit(1).alias("e"), F.lit(0).alias("r")).unionByName(
        remapped.select(*place, F.lit(0).alias("e"), F.lit(1).alias("r")))
    places = both.groupBy(*place).agg(F.max("e").alias("e"), F.max("r").alias("r"))
    chromosomes = places.groupBy("snp_name", "chromosome").agg(F.sum("e").alias("e"), F.sum("r").alias("r"))
    return chromosomes.groupBy("snp_name").agg(
        F.sum("e").alias("exported"), F.sum("r").alias("remapped"),
        F.when((F.sum("e") > 0) & (F.sum("r") > 0), F.bool_and((F.col("e") > 0) == (F.col("r") > 0))).alias("same_chromosomes"))


def release_summary(table: DataFrame) -> DataFrame:
    """Counts per release, assembly and chromosome, and per whole assembly (chromosome null).

    Distinct names, places and alleles come from one chain of aggregates, each
    over the groups of the one before. Only names can recur on another
    chromosome; every other total is the sum over chromosomes.
    """
    here = [*GROUP, "chromosome"]
    clinical = F.coalesce(F.length("clinical_significance") > 0, F.lit(False)).cast("int")
    alleles = table.groupBy(*here, "snp_name", "position", "allele").agg(F.max(clinical).alias("clinical"))
    loci = alleles.groupBy(*here, "snp_name", "position").agg(F.count("allele").alias("alleles"), F.max("clinical").alias("clinical"))
    names = loci.groupBy(*here, "snp_name").agg(F.count("*").alias("loci"), F.sum("alleles").alias("alleles"),
                                                F.max("clinical").alias("clinical"))
    whole = names.groupBy(*GROUP, "snp_name").agg(F.sum("loci").alias("loci"), F.sum("alleles").alias("alleles"),
                                                  F.max("clinical").alias("clinical"))

    pair = F.array_sort(F.array(F.upper("ref_allele"), F.upper("allele")))
    letters = F.upper("ref_allele").rlike(r"\A[ACGT]\z") & F.upper("allele").rlike(r"\A[ACGT]\z")
    changes = (table.where(letters & (F.upper("ref_allele") != F.upper("allele")))
               .select(*here, "position", F.upper("ref_allele").alias("ref"), F.upper("allele").alias("alt"),
                       F.concat_ws("", pair).isin("AG", "CT").cast("int").alias("transition")).distinct())
    changes = changes.groupBy(*here).agg(F.sum("transition").alias("transitions"), F.sum(1 - F.col("transition")).alias("transversions"))

    sums = [F.count("*").alias("variants"), *[F.sum(c).alias(c) for c in ("loci", "alleles", "clinical")]]
    nowhere = F.lit(None).cast("string").alias("chromosome")
    total = F.lit(True).alias("total")
    parts = [names.groupBy(*here).agg(*sums).withColumn("total", F.lit(False)),
             whole.groupBy(*GROUP).agg(*sums).select("*", nowhere, total),
             changes.withColumn("total", F.lit(False)),
             changes.select(*GROUP, nowhere, "transitions", "transversions", total)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    counts = ["variants", "loci", "alleles", "clinical", "transitions", "transversions"]
    out = out.groupBy(*here, "total").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return out.select(*here, *counts, F.when(F.col("transversions") > 0, F.col("transitions") / F.col("transversions")).alias("ratio"))


def shared_genotyping(variant_pops: DataFrame, names: DataFrame) -> DataFrame:
    """How many variants each two strains were both typed on, and on how many at least one was.

    Variants typed in the same strains are counted together first, so pairs are
    made once per distinct set of strains, not once per variant.
    """
    typed = named_populations(variant_pops, names).groupBy("rs_id").agg(F.array_sort(F.array_distinct(F.filter(
        F.flatten(F.collect_list("pop_ids")), lambda s: s.isNotNull()))).alias("strains"))
    sets = typed.groupBy("strains").agg(F.count("*").alias("n"))
    single = sets.select(F.explode("strains").alias("strain"), "n").groupBy("strain").agg(F.sum("n").alias("typed"))
    first = sets.select("strains", "n", F.posexplode("strains").alias("place", "strain_a"))
    pairs = first.select("strain_a", F.explode(F.expr("slice(strains, place + 2, size(strains))")).alias("strain_b"), "n")
    shared = pairs.groupBy("strain_a", "strain_b").agg(F.sum("n").alias("shared"))
    out = (shared.join(single.select(F.col("strain").alias("strain_a"), F.col("typed").alias("a")), "strain_a")
           .join(single.select(F.col("strain").alias("strain_b"), F.col("typed").alias("b")), "strain_b"))
    total = F.col("a") + F.col("b") - F.col("shared")
    return out.select("strain_a", "strain_b", "shared", total.alias("total"), (F.col("shared") / total).alias("similarity"))


def _usable() -> Column:
    """Whether a variant row can stand in a VCF file: a place, and two different alleles of bases."""
    bases = r"\A[ACGTN]+\z"
    ref, alt = F.upper("ref_allele"), F.upper("allele")
    return F.coalesce((F.col("position") >= 1) & ref.rlike(bases) & alt.rlike(bases) & (ref != alt), F.lit(False))


def write_vcf(table: DataFrame, path: str, rejected_path: str) -> None:
    """Write variant rows as VCF files, and the rows that VCF can't hold as a table.

    Every file is complete: ``<path>/chrom=<c>/slice=<n>`` holds one, with its own
    header and the records of a range of positions; slices follow each other in
    position order, so a large chromosome is spread over many tasks.
    """
    table.where(~_usable()).write.parquet(rejected_path)
    records = (table.where(_usable()).groupBy("chromosome", "position", "snp_name", F.upper("ref_allele").alias("ref"))
               .agg(F.array_join(F.array_sort(F.collect_set(F.upper("allele"))), ",").alias("alt")))
    order = ["position", "snp_name", "ref"]
    sliced = records.repartitionByRange("chromosome", *order).withColumn("slice", F.spark_partition_id())
    first = F.row_number().over(Window.partitionBy("chromosome", "slice").orderBy(*order)) == 1
    line = F.concat_ws("\t", "chromosome", F.col("position").cast("string"), "snp_name", "ref", "alt", F.lit("."), F.lit("."), F.lit("."))
    lines = sliced.select(F.col("chromosome").alias("chrom"), "slice", *order,
                          F.when(first, F.concat_ws("\n", F.lit(VCF_HEADER), line)).otherwise(line).alias("line"))
    (lines.sortWithinPartitions("chrom", "slice", *order).select("chrom", "slice", "line")
     .write.partitionBy("chrom", "slice").text(path))


def read_vcf(spark: SparkSession, path: str) -> DataFrame:
    """The records of written VCF files; none if no row could be written."""
    if not any(name.startswith("chrom=") for name in file_names(spark, path)):
        return spark.createDataFrame([], "chromosome string, position int, snp_name string, ref_allele string, alt string")
    fields = F.split("value", "\t", -1)
    lines = spark.read.schema("value string").option("lineSep", "\n").text(f"{path}/*/*").where("not startswith(value, '#')")
    return lines.select(fields[0].alias("chromosome"), fields[1].cast("int").alias("position"), fields[2].alias("snp_name"),
                        fields[3].alias("ref_allele"), fields[4].alias("alt"))


# Jobs over a table folder.

def trace_retired_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became in release b149 of every variant of release b138 on assembly 17."""
    table = read_table(spark, tables_dir, "variant_rows")
    return retired_variants(release_rows(table, "b138", 17), release_rows(table, "b149", 17),
                            read_table(spark, tables_dir, "merge_history"))


def audit_remapped_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants lost, added, multiplied or moved between release b149 on assembly 17 and the remapped files."""
    return compare_places(release_rows(read_table(spark, tables_dir, "variant_rows"), "b149", 17),
                          good_positions(read_table(spark, tables_dir, "position_lines")))


def summarize_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality summary of the stored variant table."""
    return release_summary(read_table(spark, tables_dir, "variant_rows"))


def strain_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far any two strains were typed on the same variants."""
    return shared_genotyping(populations_per_variant(read_table(spark, tables_dir, "genotype_records")),
                             population_names(read_table(spark, tables_dir, "populations")))


def export_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release b149 on assembly 17 written as VCF files and read back."""
    work = new_work_dir(spark, "vcf")
    write_vcf(release_rows(read_table(spark, tables_dir, "variant_rows"), "b149", 17), f"{work}/vcf", f"{work}/rejected_rows")
    return read_vcf(spark, f"{work}/vcf")


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# as its check, over tables registered under their names.

TRACE_RETIRED_VARIANTS_SQL = """
WITH RECURSIVE cur AS (SELECT DISTINCT snp_name FROM variant_rows WHERE source = 'b149' AND map_key = 17),
old AS (SELECT DISTINCT snp_name FROM variant_rows WHERE source = 'b138' AND map_key = 17),
step AS (SELECT old_snp_name, snp_name FROM merge_history
         QUALIFY row_number() OVER (PARTITION BY old_snp_name ORDER BY build_id DESC, snp_name) = 1),
walk AS (
  SELECT snp_name AS origin, snp_name AS place, 0 AS n, [snp_name] AS seen FROM old
  UNION ALL
  SELECT w.origin, s.snp_name, w.n + 1, list_append(w.seen, s.snp_name) FROM walk w JOIN step s ON s.old_snp_name = w.place
  WHERE w.place NOT IN (SELECT snp_name FROM cur) AND NOT list_contains(w.seen, s.snp_name)),
ends AS (SELECT origin, place, n FROM walk WHERE place IN (SELECT snp_name FROM cur))
SELECT o.snp_name, CASE WHEN e.n = 0 THEN 'kept' WHEN e.n > 0 THEN 'merged' ELSE 'withdrawn' END AS status,
       e.place AS current_name, e.n AS merges
FROM old o LEFT JOIN ends e ON e.origin = o.snp_name"""

AUDIT_REMAPPED_POSITIONS_SQL = r"""
WITH f AS (SELECT string_split_regex(line, '\s') AS f FROM position_lines),
r AS (SELECT DISTINCT f[3] AS snp_name, f[1] AS chromosome, TRY_CAST(f[2] AS INTEGER) AS position FROM f
      WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
        AND f[1] <> '' AND f[3] <> ''),
e AS (SELECT DISTINCT snp_name, chromosome, position FROM variant_rows WHERE source = 'b149' AND map_key = 17),
rn AS (SELECT snp_name, count(*) AS n, list_sort(list(DISTINCT chromosome)) AS c FROM r GROUP BY 1),
en AS (SELECT snp_name, count(*) AS n, list_sort(list(DISTINCT chromosome)) AS c FROM e GROUP BY 1)
SELECT coalesce(en.snp_name, rn.snp_name) AS snp_name, coalesce(en.n, 0) AS exported, coalesce(rn.n, 0) AS remapped,
       en.c = rn.c AS same_chromosomes
FROM en FULL OUTER JOIN rn ON en.snp_name = rn.snp_name"""

SUMMARIZE_RELEASES_SQL = """
WITH v AS (SELECT *, upper(ref_allele) AS r, upper(allele) AS a FROM variant_rows),
c AS (
  SELECT source, map_key, chromosome, count(DISTINCT snp_name) AS variants,
         count(DISTINCT (chromosome, position, snp_name)) AS loci,
         count(DISTINCT (chromosome, position, snp_name, allele)) FILTER (allele IS NOT NULL) AS alleles,
         count(DISTINCT snp_name) FILTER (clinical_significance <> '') AS clinical,
         count(DISTINCT (chromosome, position, r, a)) FILTER (r || a IN ('AG', 'GA', 'CT', 'TC')) AS transitions,
         count(DISTINCT (chromosome, position, r, a)) FILTER (r || a IN ('AC', 'CA', 'AT', 'TA', 'CG', 'GC', 'GT', 'TG')
           AND length(r) = 1) AS transversions
  FROM v GROUP BY GROUPING SETS ((source, map_key, chromosome), (source, map_key)))
SELECT *, CASE WHEN transversions > 0 THEN transitions / transversions END AS ratio FROM c"""

STRAIN_OVERLAP_SQL = r"""
WITH g AS (
  SELECT regexp_extract(file_name, '^gt_chr(.*)\.xml\.gz$', 1) AS c, _rsId AS rs, SsInfo FROM genotype_records
  WHERE regexp_full_match(file_name, 'gt_chr.*\.xml\.gz')
  QUALIFY row_number() OVER (PARTITION BY file_name, _rsId ORDER BY rec_ord DESC) = 1),
s AS (SELECT c, rs, unnest(SsInfo) AS s FROM g),
b AS (SELECT c, rs, unnest(s.ByPop) AS b FROM s),
p AS (SELECT regexp_extract(file_name, '^gt_chr(.*)\.xml\.gz$', 1) AS c, _popId AS id, _locPopId AS name FROM populations
      QUALIFY row_number() OVER (PARTITION BY file_name, _popId ORDER BY rec_ord DESC) = 1),
t AS (SELECT DISTINCT rs, coalesce(p.name, b.b._popId) AS strain FROM b LEFT JOIN p ON p.c = b.c AND p.id = b.b._popId
      WHERE b.b._popId IS NOT NULL),
n AS (SELECT strain, count(*) AS n FROM t GROUP BY 1),
x AS (SELECT t.strain AS a, u.strain AS b, count(*) AS shared FROM t JOIN t u ON t.rs = u.rs AND t.strain < u.strain GROUP BY 1, 2)
SELECT a, b, shared, na.n + nb.n - shared AS total, shared / (na.n + nb.n - shared) AS similarity
FROM x JOIN n na ON na.strain = a JOIN n nb ON nb.strain = b"""

EXPORT_VCF_SQL = """
SELECT chromosome, position, snp_name, upper(ref_allele) AS ref_allele,
       array_to_string(list_sort(list(DISTINCT upper(allele))), ',') AS alt
FROM variant_rows
WHERE source = 'b149' AND map_key = 17 AND position >= 1 AND regexp_full_match(upper(ref_allele), '[ACGTN]+')
  AND regexp_full_match(upper(allele), '[ACGTN]+') AND upper(ref_allele) <> upper(allele)
GROUP BY 1, 2, 3, 4"""
