"""DataFrame-to-DataFrame operators of the engine.

``persons`` merges repeated person rows and tests populations; ``dimensions``
builds each person's value sets (or presence flags) in one shuffle; ``cube``
counts cells of any list of cuboids in one aggregate and computes coverage;
``hierarchy`` rolls occupations up one level or to any depth; ``keys`` holds
the cuboid and cell-key dictionaries and the long and wide key forms;
``lookup`` finds cells by position or predicate; ``labels`` keeps the first
delivered label and builds exports; ``audit`` reports repeated and
conflicting keys; ``catalog`` resolves fills and their statuses.
"""
