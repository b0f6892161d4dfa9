"""A small hand-traced release: six variant records, a genotype file and a tiny genome.

The records are made up for the tests. They cover a reverse-strand locus, a
multi-allelic site, an in-del, a record placed on two chromosomes, an
unplaced record and repeat notation.
"""

from __future__ import annotations

import gzip
import os

VARIANT_XML = """<ExchangeSet xmlns="urn:example:variants">
  <Rs rsId="1" snpClass="snp" snpType="notwithdrawn" molType="genomic" genotype="true">
    <Het type="est" value="0.5" stdError="0.01"/>
    <Sequence exemplarSs="11" ancestralAllele="A"><Observed>A/G</Observed></Sequence>
    <Ss ssId="11" orient="forward" validated="by-cluster"><Sequence><Observed>C/T</Observed></Sequence></Ss>
    <Ss ssId="12" orient="reverse" validated="by-frequency"/>
    <Ss ssId="13" orient="forward" validated="by-frequency"/>
    <Assembly groupLabel="Rnor_6.0" dbSnpBuild="149" genomeBuild="6.0">
      <Component chromosome="1" start="0" end="9" orientation="fwd">
        <MapLoc asnFrom="4" asnTo="4" orient="forward">
          <FxnSet fxnClass="reference" mrnaAcc="NM_1" readingFrame="1"/>
          <FxnSet fxnClass="missense" mrnaAcc="NM_1" readingFrame="2"/>
        </MapLoc>
      </Component>
      <SnpStat mapWeight="unique"/>
    </Assembly>
    <Assembly groupLabel="Rn_Celera">
      <Component chromosome="1" start="100" orientation="fwd"><MapLoc asnFrom="4" asnTo="4" orient="forward"/></Component>
    </Assembly>
    <MergeHistory rsId="90" buildId="120"/>
    <MergeHistory rsId="90" buildId="125"/>
    <hgvs>NM_1:c.5A&gt;G</hgvs>
    <Phenotype><ClinicalSignificance>pathogenic</ClinicalSignificance><ClinicalSignificance>other</ClinicalSignificance></Phenotype>
    <Frequency freq="0.25" sampleSize="100" allele="G"/>
  </Rs>
  <Rs rsId="2" snpClass="snp">
    <Het type="est" value="0.1"/>
    <Sequence><Observed>A/C/T</Observed></Sequence>
    <Assembly groupLabel="Rnor_6.0">
      <Component chromosome="1" start="10" orientation="fwd">
        <MapLoc asnFrom="0" asnTo="0" orient="reverse"><FxnSet fxnClass="intron"/></MapLoc>
      </Component>
    </Assembly>
    <Frequency freq="0.1" sampleSize="50" allele="A"/>
  </Rs>
  <Rs rsId="3" snpClass="in-del">
    <Sequence><Observed>-/TG</Observed></Sequence>
    <Assembly groupLabel="Rnor_6.0">
      <Component chromosome="1" start="0" orientation="fwd"><MapLoc asnFrom="1" asnTo="2" orient="forward"/></Component>
    </Assembly>
    <hgvs>never-stored</hgvs>
  </Rs>
  <Rs rsId="4" snpClass="snp">
    <Sequence><Observed>C/T</Observed></Sequence>
    <Assembly groupLabel="Rnor_6.0">
      <Component chromosome="2" start="0" orientation="fwd">
        <MapLoc asnFrom="2" asnTo="2" orient="forward"><FxnSet fxnClass="utr" mrnaAcc="NM_2"/></MapLoc>
      </Component>
      <Component chromosome="1" start="10" orientation="fwd"><MapLoc asnFrom="4" asnTo="4" orient="forward"/></Component>
      <SnpStat mapWeight="multiple"/>
    </Assembly>
  </Rs>
  <Rs rsId="5" snpClass="snp">
    <Sequence><Observed>A/T</Observed></Sequence>
    <Assembly groupLabel="Rnor_6.0">
      <Component chromosome="1" orientation="fwd"><MapLoc asnFrom="6" asnTo="6" orient="forward"/></Component>
    </Assembly>
  </Rs>
  <Rs rsId="6" snpClass="snp">
    <Sequence><Observed>(CA)2/3</Observed></Sequence>
    <Assembly groupLabel="Rnor_6.0">
      <Component chromosome="1" start="10" orientation="fwd"><MapLoc asnFrom="9" asnTo="9" orient="reverse"/></Component>
    </Assembly>
  </Rs>
</ExchangeSet>
"""

GENOTYPE_XML = """<GenoExchange>
  <Population popId="7" locPopId="StrainA"/>
  <Population popId="8" locPopId="StrainB"/>
  <SnpInfo rsId="1">
    <SsInfo><ByPop popId="8"/><ByPop popId="7"/></SsInfo>
    <SsInfo><ByPop popId="7"/></SsInfo>
  </SnpInfo>
  <SnpInfo rsId="2"><SsInfo><ByPop popId="7"/></SsInfo></SnpInfo>
  <SnpInfo rsId="2"/>
</GenoExchange>
"""

# Genome as tiles of ten bases: chromosome 1 has two tiles, chromosome 2 one.
GENOME_TILES = [(17, "1", 0, "ACGTACGTAC"), (17, "1", 1, "GGGGCCCCTT"), (17, "2", 0, "TTTTTTTTTT")]
GENOME_TILE_WIDTH = 10

# Expected load: snp_name, position, ref_allele, allele, maf_allele, map_loc_count, function_class.
EXPECTED_LOAD = [
    ("rs1", 5, "A", "G", "G", 1, "missense NM_1, reference NM_1"),
    ("rs2", 11, "G", "T", "T", 1, "intron null"),
    ("rs2", 11, "G", "A", "T", 1, "intron null"),
    ("rs4", 3, "G", "C", None, 2, "utr NM_2"),
    ("rs4", 3, "G", "T", None, 2, "utr NM_2"),
    ("rs4", 15, "C", "T", None, 2, None),
    ("rs6", 20, "T", "(GT)2", None, 1, None),
    ("rs6", 20, "T", "(GT)3", None, 1, None),
]

EXPECTED_RNOR_CHR1 = """##gff-version 3
Chr1	dbSNP_uniqueInContig	SNP	2	2	.	.	.	ID=rs3_1;Name=ratdbsnp1chr1;Alias=rs3;allele=-/TG
Chr1	dbSNP_uniqueInContig	SNP	5	5	.	.	.	ID=rs1_2;Name=ratdbsnp2chr1;Alias=rs1;type=missense;allele=A/G;mapweight=unique;strain=7,8;readingFrame=2;validated=by-frequency
Chr1	dbSNP_uniqueInContig	SNP	7	7	.	.	.	ID=rs5_3;Name=ratdbsnp3chr1;Alias=rs5;allele=A/T
Chr1	dbSNP_uniqueInContig	SNP	11	11	.	.	.	ID=rs2_4;Name=ratdbsnp4chr1;Alias=rs2;type=intron;allele=A/C/T
Chr1	dbSNP_moreThanOneHit	SNP	15	15	.	.	.	ID=rs4_5;Name=ratdbsnp5chr1;Alias=rs4;allele=C/T;mapweight=multiple
Chr1	dbSNP_uniqueInContig	SNP	20	20	.	.	.	ID=rs6_6;Name=ratdbsnp6chr1;Alias=rs6;allele=(CA)2/3
Chr2	dbSNP_moreThanOneHit	SNP	3	3	.	.	.	ID=rs4_7;Name=ratdbsnp7chr2;Alias=rs4;allele=C/T;mapweight=multiple
"""

EXPECTED_CELERA_CHR1 = """##gff-version 3
Chr1	dbSNP_uniqueInContig	SNP	105	105	.	.	.	ID=rs1_1;Name=ratdbsnp1chr1;Alias=rs1;allele=A/G;strain=7,8;validated=by-frequency
"""


def write_release(folder: str) -> tuple[str, str]:
    """Write the gzipped variant and genotype files; return their paths."""
    os.makedirs(folder, exist_ok=True)
    variants = os.path.join(folder, "ds_ch1.xml.gz")
    genotypes = os.path.join(folder, "gt_chr1.xml.gz")
    with gzip.open(variants, "wt") as out:
        out.write(VARIANT_XML)
    with gzip.open(genotypes, "wt") as out:
        out.write(GENOTYPE_XML)
    return variants, genotypes
