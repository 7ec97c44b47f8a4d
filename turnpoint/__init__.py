"""Turnpoint: Spark pipelines that predict upturns and downturns in local housing markets."""

__version__ = "0.1.0"
