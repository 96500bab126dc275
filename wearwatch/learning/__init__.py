"""Distributed training and tuning of failure classifiers.

Logistic regression, decision trees and random forests use MLlib. MLlib supports neither second-order boosting nor
neural networks with ReLU, dropout, batch normalisation or class weights, so those two model families are trained with
iterative Spark passes over cached NumPy blocks.
"""
