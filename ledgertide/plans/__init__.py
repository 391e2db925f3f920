"""Plans: end-to-end flows composed from sources and operators."""
