"""Clinical population analytics on Spark: identify and score care gaps from FHIR bundles."""
