"""DataFrame -> DataFrame operators: quality checks, staging and the star model,
KPIs, slicing, rankings, reports, intake validation, ids and estimates."""
