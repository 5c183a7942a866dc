"""Resumable pipelines that turn raw inputs into published reports through persisted stages."""
