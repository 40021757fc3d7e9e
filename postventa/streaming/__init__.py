"""Structured Streaming jobs: daily parts sales, net workshop orders and the
merge of document-header versions, each restartable from its checkpoint."""
