"""Sources of file records: Parquet tables, directory trees and remote sites."""
