"""tokenledger: usage and cost analytics for LLM API gateways on Apache Spark.

The library turns gateway call logs and event-topic messages into priced, attributed
usage events, cleans them into a staging view, and builds the cost marts, reports,
data-quality checks and streaming aggregates that a platform team uses to attribute
LLM spend to teams, users, features and models.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst plans batch and streaming inputs alike.  ``tokenledger.jobs``
holds entry points that read the source tables from a folder and run one job.
"""

__version__ = "0.1.0"
