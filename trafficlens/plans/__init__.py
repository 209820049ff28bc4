"""The analyses, each a function from input DataFrames to a result
DataFrame.  Grouped by theme: traffic and conversion over sessions,
pages, bounce and landing pages, funnels, data quality, approximate
reports, and stored outputs."""
