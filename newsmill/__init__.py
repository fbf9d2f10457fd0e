"""Turn news-crawl archives into clean, labelled page tables with Apache Spark."""

__version__ = "0.1.0"
