"""End-to-end jobs (``jobs``) and ready-made queries over a folder of tables (``table_queries``)."""
