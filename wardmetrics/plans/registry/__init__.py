"""The insured population and its identifiers."""
