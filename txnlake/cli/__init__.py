"""The ``txnlake`` command-line interface."""
