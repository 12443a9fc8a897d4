"""airgrid: hourly weather and air-quality series on Spark.

The package turns feed bodies, landed CSV lines and partner exports into one
validated hourly series per place, and computes the pollution, temperature,
rainfall and heat-stress analyses a dashboard needs from it.  Every operator
is a plain function from DataFrame to DataFrame, so Catalyst sees one plan.
"""

__all__ = ["spec"]
