"""Target data mixture for the predefined corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.expressions import constant
from panelcast.llm.mixing import Level, Mixture

# The sources that make up each curated domain. All other sources are web crawls.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DEFAULT_DOMAIN = "web"

TRAINING_MIXTURE = Mixture(
    levels=(
        Level("domain", {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}),
        Level("lang", {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}, default=0.05),
        Level("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
    seed=1,
)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a `domain` column based on `source`. Null and unlisted sources get `DEFAULT_DOMAIN`."""
    source_to_domain = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    mapped_domain = F.try_element_at(
        constant(source_to_domain, "map<string, string>"), F.col("source")
    )
    return docs.withColumn("domain", F.coalesce(mapped_domain, F.lit(DEFAULT_DOMAIN)))
