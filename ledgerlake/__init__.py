"""ledgerlake: municipal finance reports on Spark.

Clean landed spreadsheet reports into typed tables, catalog and maintain the
landing folder, harvest new spreadsheets from portal pages, answer report
queries in Nepali or English, and measure and rate-limit report API use.
Entry points live in :mod:`ledgerlake.plans`.
"""
