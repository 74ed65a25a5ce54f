"""Data sources and storage: input tables, directory trees and versioned stores."""
